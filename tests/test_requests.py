"""Batch search against single searches, limits, exported text and loads of the store."""

import datetime as dt

import pytest

from lexis.operators import search as se
from lexis.operators import store as st
from lexis.plans import runs


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_batch_equals_single_searches_for_any_length(spark):
    words = [f"w{i:02}" for i in range(40)]
    postings = [(w, doc, 1.0 / (3 + i)) for i, w in enumerate(words) for doc in ("a", "b", "c")[: 2 + i % 2]]
    weighted = spark.createDataFrame(postings, "term string, doc string, weight double")
    asked = {1: words, 2: ["w01"], 3: ["w03", "w01", "w03"], 4: ["w01", "none"], 5: [], 6: None, 7: ["w01", "w02", "w05"], 8: ["w01"]}
    requests = spark.createDataFrame(list(asked.items()) * 2, "query_id long, terms array<string>")
    found = se.search_batch(weighted, requests).collect()
    for query_id, terms in asked.items():
        single = se.search(weighted, terms).collect() if terms else []
        batch = [(r.doc, r.score, r.rank) for r in found if r.query_id == query_id]
        assert sorted(batch) == sorted((r.doc, r.score, r.rank) for r in single)
    best = se.search_batch(weighted, requests, limit=1).collect()
    assert sorted(map(tuple, best)) == sorted(tuple(r) for r in found if r["rank"] == 1)


def test_closest_documents_of_requests_without_hits(spark):
    postings = [("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 1.0), ("b", "z", 5.0), ("c", "y", 1.0), ("d", "z", None)]
    weighted = spark.createDataFrame(postings, "term string, doc string, weight double")
    asked = {1: ["a", "b"], 2: ["c", "b", "a", "b"], 3: ["a", "b", "c"], 4: ["d"], 5: [], 6: None, 7: [None],
             8: ["c", "none", None], 9: ["b", "c"], 10: ["a", None]}
    requests = spark.createDataFrame(list(asked.items()) * 2, "query_id long, terms array<string>")
    found = sorted(map(tuple, se.closest_hits(weighted, requests).collect()))
    assert found == [
        (2, 3, 2, 2, "y", 3.0), (3, 3, 2, 2, "y", 3.0), (4, 1, 0, 0, None, None),
        (8, 2, 1, 1, "y", 1.0), (9, 2, 1, 3, "z", 5.0),
    ]


def test_search_of_exported_text_equals_search_of_the_index(spark, tables):
    words = runs._widest_corpus_terms(spark, tables, 2)
    exported = {r.doc: r.score for r in runs.search_exported_corpus(spark, tables, words).collect()}
    direct = {r.doc: r.score for r in runs.search_corpus(spark, tables, words).collect()}
    assert exported and exported.items() <= direct.items()
    assert all(" " in doc or "," in doc or doc[-1].isdigit() for doc in direct.keys() - exported.keys())


def test_top_k_is_the_head_of_the_whole_result(spark, tables):
    whole = {(r["rank"], r.doc, r.score) for r in runs.search_index_lines(spark, tables).collect()}
    top = set(map(tuple, runs.search_index_lines_top_k(spark, tables, k=3).collect()))
    assert top == {r for r in whole if r[0] <= 3}


def test_compaction_keeps_the_current_cells(spark, tables):
    compacted = runs.store_compaction(spark, tables)
    again = st.current_cells(compacted).drop("versions")
    assert compacted.count() == runs.current_store_cells(spark, tables).count()
    assert compacted.exceptAll(again.select(compacted.columns)).count() == 0


def test_loads_of_a_store(spark):
    def at(hour, minute):
        return dt.datetime(2011, 5, 1, hour, minute)

    rows = [("a", "tf", "x", "1", at(1, 10)), ("a", "tf", "x", "1", at(1, 10)), ("b", "df", "value", "1", at(2, 5)),
            ("a", "tf", "x", "2", at(3, 6)), ("a", "tf", "y", "2", at(4, 6)), ("b", "tf", "x", "2", at(9, 0))]
    cells = spark.createDataFrame(rows, "term string, family string, qualifier string, value string, written_at timestamp")
    found = [tuple(r) for r in st.store_loads(cells).orderBy("started_at").collect()]
    assert found == [
        (at(1, 10), at(2, 5), 2, 2, 1, 1),
        (at(3, 6), at(4, 6), 1, 2, 1, 2),
        (at(9, 0), at(9, 0), 1, 1, 1, 1),
    ]
