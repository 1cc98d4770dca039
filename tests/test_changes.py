"""Index refresh, near duplicates, similar files and suggestions against plain computations."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lexis.functions.text import terms_of
from lexis.operators import suggest
from lexis.plans import jobs, runs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def current(spark, tables):
    """Text and distinct terms of every file after the logged changes."""
    texts = {r.path: r.text for r in spark.read.parquet(f"{tables}/corpus_files.parquet").collect()}
    for r in sorted(spark.read.parquet(f"{tables}/file_changes.parquet").collect(), key=lambda r: r.change_id):
        texts[r.path] = r.text
    rows = [(doc, text) for doc, text in texts.items() if text is not None]
    found = spark.createDataFrame(rows, "doc string, text string").select("doc", "text", terms_of("text").alias("terms")).collect()
    return {r.doc: (r.text, r.terms) for r in found}


def test_refreshed_index_is_that_of_the_current_files(spark, tables, current):
    counts, df = defaultdict(int), defaultdict(int)
    for doc, (_, terms) in current.items():
        for term in terms:
            counts[term, doc] += 1
        for term in set(terms):
            df[term] += 1
    found = runs.refresh_corpus_index(spark, tables).collect()
    assert len(found) == len(counts)
    assert {(r.term, r.doc): (r.tf, r.df) for r in found} == {(t, d): (n, df[t]) for (t, d), n in counts.items()}


def test_near_duplicates_equal_all_pairs(spark, tables, current):
    sets = sorted((doc, text, set(terms)) for doc, (text, terms) in current.items() if terms)
    expected = {}
    for k, (doc, text, terms) in enumerate(sets):
        for other, other_text, other_terms in sets[k + 1 :]:
            shared, either = len(terms & other_terms), len(terms | other_terms)
            if 10 * shared >= 8 * either:
                expected[doc, other] = (shared / either, text == other_text)
    found = runs.corpus_near_duplicates(spark, tables).collect()
    assert len(found) == len(expected) and {(r.doc, r.other_doc): (r.similarity, r.same_text) for r in found} == expected


def test_similar_files(spark, tables):
    weights = defaultdict(dict)
    for r in runs.weigh_corpus_files(spark, tables).collect():
        weights[r.doc][r.term] = r.weight
    length = {doc: math.sqrt(sum(w * w for _, w in sorted(ws.items()))) for doc, ws in weights.items()}
    given = sorted(weights)[len(weights) // 2]
    cosine = {}
    for doc in weights.keys() - {given}:
        if shared := sorted(weights[doc].keys() & weights[given].keys()):
            cosine[doc] = sum(weights[doc][t] * weights[given][t] for t in shared) / (length[doc] * length[given])
    found = runs.similar_corpus_files(spark, tables, given, 5).orderBy("rank").collect()
    assert [r.similarity for r in found] == pytest.approx(sorted(cosine.values(), reverse=True)[:5])
    assert all(r.similarity == pytest.approx(cosine[r.doc]) for r in found) and [r.rank for r in found] == list(range(1, len(found) + 1))
    assert runs.similar_corpus_files(spark, tables, "no such file").count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + [0] * len(b) if not (last := row) else [i, *last[1:]]
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return row[-1]


def test_suggestions_equal_those_of_all_terms(spark):
    rng = random.Random(3)
    letters = "abé🙂Ж"
    terms = {"".join(rng.choices(letters, k=rng.choice([1, 2, 3, 5, 8, 31, 33, 35, 60]))) for _ in range(150)}
    words = set()
    for term in sorted(terms):
        word = list(term)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choices(letters, k=rng.randrange(2))
        words.add("".join(word).upper())
    dfs = {term: rng.randrange(1, 4) for term in terms} | {" ": 9}
    known = spark.createDataFrame(list(dfs.items()), "term string, df long")
    found = suggest.suggest_words(spark.createDataFrame([(w,) for w in words], "word string"), known).collect()
    assert {r.word for r in found} == words and len(found) == len(words)
    for r in found:
        near = [(d, -dfs[t], t.encode(), t) for t in terms if (d := edits(r.word.lower(), t.lower())) <= 2]
        assert (r.distance, r.suggestion) == ((min(near)[0], min(near)[3]) if near else (None, None))


def test_suggestions_for_logged_requests(spark, tables):
    unknown = runs.unknown_request_terms(spark, tables).where("word is not null").groupBy("word").count()
    found = runs.suggest_request_words(spark, tables).collect()
    assert {r.word: r.requests for r in found} == {r.word: r["count"] for r in unknown.collect()}
    assert all((r.suggestion is None) == (r.distance is None) for r in found) and any(r.suggestion for r in found)


@pytest.mark.parametrize("run", ["search_term_store", "search_exported_corpus", "search_index_lines", "search_index_lines_top_k"])
def test_searches_refuse_an_empty_word_list(spark, tables, run):
    with pytest.raises(ValueError):
        getattr(runs, run)(spark, tables, [])


@pytest.mark.parametrize("run", ["lookup_store_terms", "filter_index_terms"])
def test_no_words_look_up_nothing(spark, tables, run):
    assert getattr(runs, run)(spark, tables, []).count() == 0


@pytest.mark.parametrize("language", ["tr", "lt", "en"])
def test_lower_case_in_any_locale(spark, language):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    try:
        locale.setDefault(locale.forLanguageTag(language))
        text = "É TITLE Ì İX JĮ ΟΔΟΣ"
        found = spark.createDataFrame([(text,)], "text string").select(terms_of("text")).first()[0]
    finally:
        locale.setDefault(before)
    assert found == text.lower().split()


def test_changed_texts_are_dealt_before_they_are_split(spark, scratch, monkeypatch):
    index = spark.createDataFrame([("a", "x", 1, 1)], "term string, doc string, tf long, df long")
    latest = spark.createDataFrame([("x", "b"), ("y", "b c")], "doc string, text string").coalesce(1)
    seen, refresh = [], jobs.ch.refresh_index
    monkeypatch.setattr(jobs.ch, "refresh_index", lambda old, new: seen.append(new.rdd.getNumPartitions()) or refresh(old, new))
    rows = jobs.refresh_index(index, latest, scratch + "/index").collect()
    assert sorted(map(tuple, rows)) == [("b", "x", 1, 2), ("b", "y", 1, 2), ("c", "y", 1, 1)]
    assert seen == [spark.sparkContext.defaultParallelism]
