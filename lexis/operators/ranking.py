"""Row numbering by a total order, without funnelling rows into one task.

A window with no partition (or with one hot partition) sorts every row in a
single task. Instead the rows are range-partitioned and sorted by the order,
numbered inside each task, and shifted by the row counts of the tasks before
them. Only those counts (one per task) travel to a broadcast. The input is
written once to the session's shared folder, so the sort's sampling pass
reads a table instead of recomputing the plan, and the sorted rows are
written once more carrying their task number and position, so the counts and
the final rows come from the same data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexis.operators.skew import HOT_ROWS, join_per_key
from lexis.session import new_run_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _number_globally(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``_row``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (break ties with a key) so that the
    numbering is repeatable.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "rank")
    df.write.parquet(f"{folder}/input")
    staged = spark.read.parquet(f"{folder}/input")
    staged.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).write.parquet(f"{folder}/numbered")
    ordered = spark.read.parquet(f"{folder}/numbered")
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task of the sort: the broadcast is bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn("_row", F.col("_offset") + local)
        .drop("_mid", "_part", "_offset")
    )


def rank_by(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` over all rows."""
    numbered = _number_globally(df, order)
    return numbered.withColumn(name, (F.col("_row") + 1).cast("int")).drop("_row")


def rank_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank", large: int = HOT_ROWS
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its group.

    The rows are written once. Groups of up to ``large`` rows are ranked by a
    window, each in one task. The rows of larger groups are numbered over the
    whole table instead, so that a group with a third of all rows is spread
    over many tasks. Both ways give the same ranks.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "rank-groups")
    df.write.parquet(path)
    staged = spark.read.parquet(path)
    in_group = F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("int")
    # At most the number of rows / ``large`` groups.
    sizes = staged.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > large)
    if sizes.isEmpty():
        return staged.withColumn(name, in_group)
    big = F.broadcast(sizes.select(*groups))
    small = staged.join(big, groups, "left_anti").select(df.columns).withColumn(name, in_group)
    return small.unionByName(_rank_large_groups(staged.join(big, groups, "left_semi").select(df.columns), groups, order, name))


def _rank_large_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Rank within groups that are too large for one task.

    Rows are numbered over the whole table ordered by group then ``order``; a
    row's rank is its number minus its group's first number. The first numbers
    (one row per group) are joined so that a large group stays spread.
    """
    numbered = _number_globally(df, [F.col(g).asc() for g in groups] + list(order))
    first = numbered.groupBy(*groups).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    return (
        join_per_key(numbered, first, groups, size="_rows", spread_by="_row")
        .withColumn(name, (F.col("_row") - F.col("_first") + 1).cast("int"))
        .drop("_row", "_first", "_rows")
    )


def top_rows(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Planned as a distributed top-k (TakeOrderedAndProject); the final window
    only sees those ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank.

    Spark applies the limit before the shuffle too, so a task ships at most
    ``k`` rows of a group.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(name, rank).where(F.col(name) <= k)
