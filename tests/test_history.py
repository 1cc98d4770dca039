"""Searches as of a request's time, effects of a reload on answers, and ranks of large groups."""

import datetime as dt

from pyspark.sql import functions as F

from lexis.operators import search as se
from lexis.operators import store as st
from lexis.operators.ranking import rank_within

CELLS = "term string, family string, qualifier string, value string, written_at timestamp"
REQUESTS = "query_id long, terms array<string>, asked_at timestamp"


def at(minute, micros=0):
    return dt.datetime(2011, 5, 1, 1, minute, 0, micros)


def test_reload_impact_equals_three_separate_searches(spark):
    postings = "term string, doc string, tf double, df double"
    old = spark.createDataFrame(
        [("a", "x", 1.0, 2.0), ("a", "y", 3.0, 2.0), ("b", "x", 1.0, None), ("b", "y", 1.0, None), ("c", "x", 1.0, 1.0),
         ("d", "x", 2.0, 0.0), ("e", "z", 1.0, 1.0)], postings)
    batch = spark.createDataFrame([("a", "x", 9.0, 1.0), ("b", "z", 1.0, 2.0), ("f", "x", 1.0, 1.0)], postings)
    terms = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("f", 1.0), ("e", 5.0)], "term string, df double")
    asked = {1: ["a"], 2: ["a", "b"], 3: ["c"], 4: ["d"], 5: ["e"], 6: ["f", "a"], 7: [], 8: None, 9: ["none", "a"]}
    requests = spark.createDataFrame(list(asked.items()) * 2, "query_id long, terms array<string>")
    found = {r.query_id: r for r in se.reload_impact(st.reload_weights(old, batch, terms), requests).collect()}
    assert sorted(found) == sorted(asked)
    stores = {"now": old, "merge": st.upsert(old, batch, terms), "replace": st.upsert(old, batch, terms, "replace")}
    hits = {}
    for version, store in stores.items():
        answers = se.search_batch(st.searchable(st.weigh_store_postings(store)), requests).collect()
        for query_id in asked:
            docs = [r.doc for r in sorted(answers, key=lambda r: r["rank"]) if r.query_id == query_id]
            hits[version, query_id] = docs
            assert found[query_id][f"hits_{version}"] == len(docs)
            assert found[query_id][f"top_{version}"] == (docs[0] if docs else None)
    for query_id in asked:
        lost = set(hits["now", query_id]) - set(hits["replace", query_id])
        assert found[query_id].lost_replace == len(lost)


def test_large_and_small_groups_get_the_same_ranks(spark):
    rows = [(g, (i * 7) % 11, i) for g, n in ((1, 40), (2, 3), (3, 9), (None, 2)) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, score int, id int")
    order = [F.col("score").desc(), F.col("id").asc()]
    window = sorted(rank_within(df, ["g"], order).collect(), key=str)
    spread = sorted(rank_within(df, ["g"], order, large=5).collect(), key=str)
    assert window == spread and len(window) == len(rows)
    first = [r for r in window if r["rank"] == 1]
    assert len(first) == 4 and all(r.score == max(x.score for x in window if x.g == r.g) for r in first)
