"""Laws of indexing and search, checked against a brute-force Python version
on small random corpora (made up for the test, with empty and repeated texts)."""

import random
from collections import Counter, defaultdict

import pytest
import regex

from lexis.operators import indexing as ix
from lexis.operators import search as se

WORDS = ["zip", "Zip", "00", "data", "rare", "été", "ΣΑΣ", "a-b", "l'x", "ﬁ", "x1"]
TERM = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def random_corpus(seed, n_docs=12):
    rng = random.Random(seed)
    docs = []
    for i in range(n_docs):
        n = rng.choice([0, 1, 3, 8, 20])
        text = " ".join(rng.choice(WORDS) for _ in range(n)) + rng.choice(["", "!", " \t"])
        docs.append((f"d{rng.randint(0, 3)}/{i}.txt", text))
    docs.append(("dup.txt", docs[1][1]))
    return docs


def brute_index(docs):
    tf = {}
    for doc, text in docs:
        for term, count in Counter(TERM.findall(text.lower())).items():
            tf[(term, doc)] = count
    df = Counter(term for term, _ in tf)
    return {(t, d): (c, df[t]) for (t, d), c in tf.items()}


def brute_search(index, words):
    words = sorted(set(words))
    per_doc = defaultdict(dict)
    for (term, doc), (tf, df) in index.items():
        if term in words:
            per_doc[doc][term] = tf / df
    hits = []
    for doc, weights in per_doc.items():
        if len(weights) == len(words):
            score = 0.0
            for w in words:
                score += weights[w]
            hits.append((doc, score))
    hits.sort(key=lambda h: (-h[1], h[0].encode("utf-8")))
    return [(doc, score, i + 1) for i, (doc, score) in enumerate(hits)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_index_and_search_match_brute_force(spark, seed):
    docs = random_corpus(seed)
    expected = brute_index(docs)
    corpus = spark.createDataFrame(docs, "doc string, text string")
    postings = ix.build_index(corpus)
    got = {(r.term, r.doc): (r.tf, r.df) for r in postings.collect()}
    assert got == expected
    weighted = ix.weigh_postings(postings)
    rng = random.Random(seed)
    terms = sorted({t for t, _ in expected})
    for _ in range(3):
        words = rng.sample(terms, min(len(terms), rng.choice([1, 2, 3])))
        ranked = [(r.doc, r.score, r.rank) for r in se.search(weighted, words).orderBy("rank").collect()]
        assert ranked == brute_search(expected, words)
        shuffled = list(reversed(words)) + words[:1]
        again = [(r.doc, r.score, r.rank) for r in se.search(weighted, shuffled).orderBy("rank").collect()]
        assert again == ranked
        wider = [(r.doc, r.score) for r in se.search(weighted, words + [terms[0]]).collect()]
        assert {d for d, _ in wider} <= {d for d, _, _ in ranked}


def test_partitioning_never_changes_results(spark):
    docs = random_corpus(7, n_docs=30)
    corpus = spark.createDataFrame(docs, "doc string, text string")
    one = sorted(tuple(r) for r in ix.build_index(corpus.coalesce(1)).collect())
    many = sorted(tuple(r) for r in ix.build_index(corpus.repartition(7)).collect())
    assert one == many
    df_law = {r.term: r.df for r in ix.build_index(corpus).collect()}
    counts = Counter(r.term for r in ix.term_frequencies(corpus).collect())
    assert df_law == dict(counts)


def test_batch_search_equals_single_searches(spark):
    docs = random_corpus(11, n_docs=25)
    corpus = spark.createDataFrame(docs, "doc string, text string")
    weighted = ix.weigh_postings(ix.build_index(corpus))
    terms = sorted({r.term for r in weighted.select("term").distinct().collect()})
    rng = random.Random(11)
    requests = [(q, rng.sample(terms, rng.choice([1, 2]))) for q in range(1, 9)]
    table = spark.createDataFrame(requests, "query_id bigint, terms array<string>")
    batch = {(r.query_id, r.doc): (r.score, r.rank) for r in se.search_batch(weighted, table).collect()}
    single = {}
    for q, words in requests:
        for r in se.search(weighted, words).collect():
            single[(q, r.doc)] = (r.score, r.rank)
    assert batch == single
