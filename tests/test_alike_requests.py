"""Requests for the same words are answered once, and every one of them gets the answer."""

import datetime as dt

import pytest

from lexis.operators import search as se

DOCS = [f"d{i:02}" for i in range(20)]


@pytest.fixture(scope="module")
def weighted(spark):
    rows = [("a", doc, 1.0 + i % 3) for i, doc in enumerate(DOCS)] + [("b", doc, 0.5) for doc in DOCS[::2]]
    return spark.createDataFrame(rows, "term string, doc string, weight double")


@pytest.fixture(scope="module")
def requests(spark):
    asked = [(i, ["a"] if i < 30 else ["b", "a"] if i % 2 else ["a", "b", "a"]) for i in range(40)]
    return spark.createDataFrame([*asked, (40, []), (41, None), (42, [None, "a"])], "query_id long, terms array<string>")


def test_hits_of_the_same_words_are_ranked_once(weighted, requests, monkeypatch):
    ranked, rank = [], se.rank_within
    monkeypatch.setattr(se, "rank_within", lambda hits, *args: ranked.append(hits.count()) or rank(hits, *args))
    found = se.search_batch(weighted, requests).collect()
    assert ranked == [20 + 10] and len(found) == 30 * 20 + 10 * 10
    assert {r.query_id for r in found} == set(range(40))


def test_lists_are_joined_once_for_the_same_words(weighted, requests):
    asked = se.group_requests(requests)
    ranked = se.search_batch(weighted, se.questions(asked))
    lists = {r.query_id: r.ranking for r in se.ranked_lists(ranked, requests, asked=asked).collect()}
    assert lists == {r.query_id: r.ranking for r in se.ranked_lists(se.search_batch(weighted, requests), requests).collect()}
    assert ranked.count() == 20 + 10 and len(lists) == 43


def test_effects_of_a_reload_are_found_once_for_the_same_words(weighted, requests, monkeypatch):
    versions = weighted.selectExpr("term", "doc", "weight as now", "weight as merge", "if(doc < 'd10', weight, null) as replace")
    asked, hits = [], se.hits_by_version
    monkeypatch.setattr(se, "hits_by_version", lambda weights, each, *args: asked.append(each.count()) or hits(weights, each, *args))
    found = {r.query_id: (r.hits_now, r.hits_replace, r.lost_replace) for r in se.reload_impact(versions, requests).collect()}
    assert asked == [2]
    assert found == {i: (20, 10, 10) if i < 30 else (10, 5, 5) if i < 40 else (0, 0, 0) for i in range(43)}


def test_docs_without_the_other_words_are_left_out_while_they_are_joined(spark):
    rows = [("rare", f"d{i}") for i in range(200)] + [("common", f"e{i}") for i in range(300)] + [("common", "d7")]
    postings = spark.createDataFrame(rows, "term string, doc string")
    words = spark.createDataFrame([(1, "rare"), (1, "common")], "query_id long, term string")
    alone, several = se.matched_postings(postings, words)
    assert alone.count() == 0 and sorted((r.term, r.doc) for r in several.collect()) == [("common", "d7"), ("rare", "d7")]


def test_copies_of_a_hit_follow_each_other(spark, weighted, requests, scratch):
    se.search_batch(weighted, requests.where("query_id < 30")).coalesce(1).write.parquet(scratch + "/hits")
    docs = [r.doc for r in spark.read.parquet(scratch + "/hits").collect()]
    assert len(docs) == 600 and sum(a != b for a, b in zip(docs, docs[1:])) == len(DOCS) - 1


def test_requests_share_a_question_whatever_the_order_of_their_words(requests):
    asked = {r.query_id: r.question for r in se.group_requests(requests).collect()}
    assert sorted(asked) == list(range(40)) and len(set(asked.values())) == 2
    assert len({asked[i] for i in range(30, 40)}) == 1


def test_best_hits_of_the_same_words_are_chosen_once(weighted, requests, monkeypatch):
    chosen, top = [], se.top_within
    monkeypatch.setattr(se, "top_within", lambda hits, *args: chosen.append(hits.count()) or top(hits, *args))
    found = se.search_batch(weighted, requests, limit=2).collect()
    assert chosen == [20 + 10] and len(found) == 40 * 2


def test_only_docs_with_two_words_are_looked_for(spark):
    rows = [("a", f"x{i}", 1.0) for i in range(50)] + [("b", f"y{i}", 2.0) for i in range(30)] + [("c", "y3", 1.0)]
    weighted = spark.createDataFrame(rows, "term string, doc string, weight double")
    asked = [(1, ["a", "b"]), (2, ["b", "a"]), (3, ["a", "b", "c"]), (4, ["a", "none"])]
    found = se.closest_hits(weighted, spark.createDataFrame(asked, "query_id long, terms array<string>")).collect()
    assert sorted(map(tuple, found)) == [
        (1, 2, 1, 80, "y0", 2.0), (2, 2, 1, 80, "y0", 2.0), (3, 3, 2, 1, "y3", 3.0), (4, 2, 1, 50, "x0", 1.0),
    ]
    known = spark.createDataFrame([(1, [(30, "b"), (50, "a")])], "query_id long, _known array<struct<_size: long, term: string>>")
    assert se._docs_with_most_words(weighted, known).count() == 0


def test_hits_are_counted_once_for_the_same_words(weighted, requests):
    asked = se.group_requests(requests)
    hits = se.batch_hits(weighted, se.questions(asked))
    assert hits.count() == 20 + 10
    counts = {r.query_id: (r.words, r.hits) for r in se.hit_counts(hits, requests, asked).collect()}
    assert counts == {i: (1, 20) if i < 30 else (2, 10) for i in range(40)} | {40: (0, 0), 41: (0, 0), 42: (2, 0)}
