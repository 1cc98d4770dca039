"""Golden tests on a five-document corpus: index, weights, searches, export."""

import pytest
from pyspark.sql import functions as F

from lexis.operators import indexing as ix
from lexis.operators import search as se
from lexis.operators.ranking import rank_by, rank_within
from lexis.plans import jobs

CORPUS = [
    ("a.txt", "zip zip zip 00 data"),
    ("b.txt", "zip 00 00 00"),
    ("c.txt", "Zip, DATA!"),
    ("d.txt", "zip rare"),
    ("e.txt", "!!!"),
]

INDEX = {
    ("00", "a.txt"): (1, 2),
    ("00", "b.txt"): (3, 2),
    ("data", "a.txt"): (1, 2),
    ("data", "c.txt"): (1, 2),
    ("rare", "d.txt"): (1, 1),
    ("zip", "a.txt"): (3, 4),
    ("zip", "b.txt"): (1, 4),
    ("zip", "c.txt"): (1, 4),
    ("zip", "d.txt"): (1, 4),
}


@pytest.fixture()
def corpus(spark):
    return spark.createDataFrame(CORPUS, "doc string, text string")


@pytest.fixture()
def weighted(corpus):
    return ix.weigh_postings(ix.build_index(corpus))


def test_index_of_corpus(corpus):
    rows = ix.build_index(corpus).collect()
    assert {(r.term, r.doc): (r.tf, r.df) for r in rows} == INDEX


def test_document_frequencies_agree(corpus):
    direct = {r.term: r.df for r in ix.corpus_document_frequencies(corpus).collect()}
    via_postings = {r.term: r.df for r in ix.document_frequencies(ix.term_frequencies(corpus)).collect()}
    assert direct == via_postings == {"00": 2, "data": 2, "rare": 1, "zip": 4}


def test_document_term_counts_gives_zero_for_empty(corpus):
    counts = {r.doc: (r.tokens, r.terms) for r in ix.document_term_counts(corpus).collect()}
    assert counts["e.txt"] == (0, 0)
    assert counts["a.txt"] == (5, 3)


def test_corpus_summary(corpus):
    row = ix.corpus_summary(corpus).collect()[0]
    assert (row.documents, row.empty_documents, row.tokens, row.terms, row.postings) == (5, 1, 13, 4, 9)
    assert (row.top_term, row.top_df) == ("zip", 4)


def test_corpus_summary_without_terms(spark):
    empty = spark.createDataFrame([("x", "!!"), ("y", "")], "doc string, text string")
    row = ix.corpus_summary(empty).collect()[0]
    assert (row.documents, row.empty_documents, row.tokens, row.terms, row.postings) == (2, 2, 0, 0, 0)
    assert row.top_term is None and row.top_df is None


@pytest.mark.parametrize(
    "words, expected",
    [
        (["zip", "00"], [("b.txt", 1.75, 1), ("a.txt", 1.25, 2)]),
        (["zip"], [("a.txt", 0.75, 1), ("b.txt", 0.25, 2), ("c.txt", 0.25, 3), ("d.txt", 0.25, 4)]),
        (["zip", "00", "data"], [("a.txt", 1.75, 1)]),
        (["rare", "00", "data"], []),
        (["zip", "nope"], []),
        (["zip", "zip"], [("a.txt", 0.75, 1), ("b.txt", 0.25, 2), ("c.txt", 0.25, 3), ("d.txt", 0.25, 4)]),
        (["Zip"], []),
    ],
)
def test_search(weighted, words, expected):
    rows = se.search(weighted, words).orderBy("rank").collect()
    assert [(r.doc, r.score, r.rank) for r in rows] == expected


def test_search_refuses_empty_query(weighted):
    with pytest.raises(ValueError):
        se.search(weighted, [])


def test_top_k(weighted):
    rows = se.search(weighted, ["zip"], limit=2).orderBy("rank").collect()
    assert [(r.doc, r.rank) for r in rows] == [("a.txt", 1), ("b.txt", 2)]


def test_score_documents_before_all_words_rule(weighted):
    rows = {r.doc: (r.score, r.matched) for r in se.score_documents(weighted, ["00", "rare"]).collect()}
    assert rows == {"a.txt": (0.5, 1), "b.txt": (1.5, 1), "d.txt": (1.0, 1)}


def test_intersect_hits_is_symmetric(weighted):
    one = {tuple(r) for r in se.intersect_hits(weighted, "zip", "00").collect()}
    other = {tuple(r) for r in se.intersect_hits(weighted, "00", "zip").collect()}
    assert one == other == {("a.txt", 0.5, 0.75, 1.25), ("b.txt", 1.5, 0.25, 1.75)}
    same = {tuple(r) for r in se.intersect_hits(weighted, "rare", "rare").collect()}
    assert same == {("d.txt", 1.0, 1.0, 1.0)}


def test_search_batch_matches_single_searches(spark, weighted):
    requests = spark.createDataFrame(
        [(1, ["zip", "00"]), (1, ["zip", "00"]), (2, ["zip"]), (3, []), (4, None), (5, ["zip", "nope"])],
        "query_id bigint, terms array<string>",
    )
    rows = se.search_batch(weighted, requests).collect()
    got = {(r.query_id, r.doc): (r.score, r.rank) for r in rows}
    assert got == {
        (1, "b.txt"): (1.75, 1),
        (1, "a.txt"): (1.25, 2),
        (2, "a.txt"): (0.75, 1),
        (2, "b.txt"): (0.25, 2),
        (2, "c.txt"): (0.25, 3),
        (2, "d.txt"): (0.25, 4),
    }
    lists = {r.query_id: r.ranking for r in se.ranked_lists(se.search_batch(weighted, requests), requests).collect()}
    assert lists == {
        1: "b.txt,a.txt",
        2: "a.txt,b.txt,c.txt,d.txt",
        3: "Nothing relative found",
        4: "Nothing relative found",
        5: "Nothing relative found",
    }
    counts = {r.query_id: (r.words, r.hits) for r in se.hit_counts(se.search_batch(weighted, requests), requests).collect()}
    assert counts == {1: (2, 2), 2: (1, 4), 3: (0, 0), 4: (0, 0), 5: (2, 0)}


def test_export_index_text(corpus, scratch):
    postings = ix.build_index(corpus)
    lines = jobs.export_index_text(postings, f"{scratch}/lines", f"{scratch}/report")
    assert sorted(r.line for r in lines.collect()) == [
        "00\ta.txt-1,b.txt-3,2",
        "data\ta.txt-1,c.txt-1,2",
        "rare\td.txt-1,1",
        "zip\ta.txt-3,b.txt-1,c.txt-1,d.txt-1,4",
    ]


def test_export_refuses_unwritable_names(spark, scratch):
    # Made-up names holding a space and a comma, which a text line cannot carry.
    corpus = spark.createDataFrame([("my file.txt", "zip"), ("a,b.txt", "zip"), ("ok.txt", "zip")], "doc string, text string")
    postings = ix.build_index(corpus)
    with pytest.raises(jobs.RejectedInputError):
        jobs.export_index_text(postings, f"{scratch}/lines", f"{scratch}/report")
    lines = jobs.export_index_text(postings, f"{scratch}/lines2", f"{scratch}/report2", skip_unwritable=True)
    assert [r.line for r in lines.collect()] == ["zip\tok.txt-1,3"]
    report = spark.read.parquet(f"{scratch}/report2")
    assert sorted(r.doc for r in report.collect()) == ["a,b.txt", "my file.txt"]


def test_tf_idf_log(corpus):
    rows = {(r.term, r.doc): r.weight for r in ix.tf_idf_log(ix.build_index(corpus), 5).collect()}
    import math

    assert rows[("zip", "a.txt")] == pytest.approx(3 * math.log(5 / 4))
    assert rows[("rare", "d.txt")] == pytest.approx(math.log(5))


def test_tokeniser_cases(spark):
    # Made-up text mixing scripts, ligatures, decomposed accents and zero-width spaces.
    text = "ΚΑΣ İstanbul ﬁne été a​b l'homme self-made 42 X"
    corpus = spark.createDataFrame([("t", text)], "doc string, text string")
    terms = sorted(r.term for r in ix.term_frequencies(corpus).collect())
    expected = sorted(["κας", "i̇stanbul", "ﬁne", "été", "a", "b", "l", "homme", "self", "made", "42", "x"])
    assert terms == expected


def test_nested_index(corpus):
    rows = {r.term: ([(p.doc, p.tf) for p in r.postings], r.df) for r in ix.nest_postings(ix.build_index(corpus)).collect()}
    assert rows["zip"] == ([("a.txt", 3), ("b.txt", 1), ("c.txt", 1), ("d.txt", 1)], 4)


def test_top_terms(corpus):
    rows = ix.top_terms_by_df(ix.corpus_document_frequencies(corpus), 3).orderBy("rank").collect()
    assert [(r.term, r.df, r.rank) for r in rows] == [("zip", 4, 1), ("00", 2, 2), ("data", 2, 3)]
    per_doc = ix.top_terms_per_document(ix.weigh_postings(ix.build_index(corpus)), 1).collect()
    assert {(r.doc, r.term) for r in per_doc} == {("a.txt", "zip"), ("b.txt", "00"), ("c.txt", "data"), ("d.txt", "rare")}


def test_global_rank_spans_partitions(spark):
    df = spark.range(0, 1000).select(F.col("id").cast("string").alias("doc"), (F.col("id") % 7).cast("double").alias("score"))
    ranked = rank_by(df.repartition(9), se.rank_order()).collect()
    ranks = sorted(r["rank"] for r in ranked)
    assert ranks == list(range(1, 1001))
    by_rank = {r["rank"]: (r.score, r.doc) for r in ranked}
    ordered = [by_rank[i] for i in range(1, 1001)]
    assert ordered == sorted(ordered, key=lambda x: (-x[0], x[1]))


def test_rank_within_groups_spans_partitions(spark):
    # One hot group holding most rows, plus small groups.
    df = spark.range(0, 2000).select(
        F.when(F.col("id") < 1500, F.lit(1)).otherwise(F.col("id") % 5 + 2).alias("query_id"),
        F.col("id").cast("string").alias("doc"),
        (F.col("id") % 11).cast("double").alias("score"),
    )
    ranked = rank_within(df.repartition(7), ["query_id"], se.rank_order()).collect()
    groups = {}
    for r in ranked:
        groups.setdefault(r.query_id, []).append((r["rank"], -r.score, r.doc))
    for rows in groups.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)


def test_explode_nested_index_gives_flat_postings(corpus):
    flat = ix.build_index(corpus)
    back = ix.explode_postings(ix.nest_postings(flat))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, flat.collect()))
