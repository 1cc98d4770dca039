"""How the hits of many requests are found, kept and written."""

import os

import pytest

from lexis.operators import search as se
from lexis.plans import jobs


@pytest.fixture(scope="module")
def weighted(spark):
    rows = [("a", f"d{i}", 1.0) for i in range(30)] + [("b", f"d{i}", 2.0) for i in range(20, 60)]
    return spark.createDataFrame(rows, "term string, doc string, weight double")


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame([(1, ["a", "b"]), (2, ["b"]), (3, ["b", "a"])], "query_id long, terms array<string>")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_docs_are_tested_where_their_postings_lie(spark, weighted, requests, scratch):
    weighted.write.parquet(scratch + "/postings")
    requests.selectExpr("query_id", "terms", "terms[0] as term").write.parquet(scratch + "/leads")
    session = se._joining_in_place(spark)
    postings, leads = (session.read.parquet(f"{scratch}/{name}") for name in ("postings", "leads"))
    holds = se.F.forall("terms", lambda word: se.F.array_contains("_terms", word))
    pairs = se._join_docs(postings, leads, ["weight"], holds)
    assert pairs.count() == 10 + 40 + 10 and "ENSURE_REQUIREMENTS" not in plan(pairs)


def test_hits_of_all_versions_are_found_without_grouping_their_words(weighted, requests):
    versions = weighted.selectExpr("term", "doc", "weight as now", "if(doc < 'd25', weight, null) as later")
    hits = se.hits_by_version(versions, requests, ["now", "later"])
    assert hits.where("now is not null").count() == 60 and hits.where("later is not null").count() == 5 + 5 + 5
    assert "collect_list" not in plan(hits)


def test_best_hits_are_kept_while_they_are_given_to_the_requests(weighted, requests):
    best = se.search_batch(weighted, requests, limit=2)
    assert best.count() == 6 and "Window" not in plan(best)


def written_files(folder):
    return [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def test_written_answers_keep_long_runs_of_copies_small(weighted, requests, scratch):
    assert jobs.answer_requests(weighted, requests, scratch + "/answers").count() == 60
    assert all(name.endswith(".zstd.parquet") for name in written_files(scratch + "/answers"))


def test_closest_docs_are_found_without_shuffling_all_docs_of_the_words(spark, weighted):
    known = spark.createDataFrame([(1, [(30, "a"), (40, "b")])], "query_id long, _known array<struct<_size: long, term: string>>")
    top = se._docs_with_most_words(weighted, known)
    assert [(r.top.matched, r.top.hits, r.top.best.doc, r.top.best.score) for r in top.collect()] == [(2, 10, "d20", 3.0)]
    assert "Exchange" not in plan(top)
