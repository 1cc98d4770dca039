"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexis.llm.staging import stage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that it can reach.

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest node around it. Depth halves or better, so the number of rounds
    grows with the logarithm of the longest chain. A round is an aggregate and
    a join on the node; joined groups of any size can be split.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    now = _fingerprint(edges)
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _linked_to_smallest(both).where("b > a").select("b", "low")
        larger = larger.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        after = stage(smaller.distinct(), "links")
        before, now = now, _fingerprint(after)
        if now == before:
            break
        edges = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _linked_to_smallest(both: DataFrame) -> DataFrame:
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.join(lowest, "a")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
