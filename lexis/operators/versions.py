"""Keeping the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str, count_as: str | None = None) -> DataFrame:
    """The row with the largest ``order_by`` for every key, plus an optional count.

    One partial aggregate per key: the winning row travels as a struct led by
    ``order_by`` (ties are broken by the remaining values, so the choice is
    repeatable). ``count_as`` names a column counting the rows of each key.
    """
    rest = [c for c in df.columns if c not in keys and c != order_by]
    newest = F.max(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_newest")
    aggs = [newest] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    grouped = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(f"_newest.{c}").alias(c) for c in [order_by] + rest]
    extra = [count_as] if count_as else []
    return grouped.select(*keys, *picked, *extra)
