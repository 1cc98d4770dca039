"""Uniform shuffle of a table into shards of exact size.

The rows of every input partition are permuted and dealt to the shards by a
communication matrix: how many rows each partition sends to each shard. Drawn
from the multivariate hypergeometric law, the matrix has exactly the counts
that a shuffle of all rows at once would give, and it is the only thing that
is decided centrally. Each shard is then permuted again.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.llm.staging import read_documents, stage

ROWS_PER_BUCKET = 20_000


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows taken from ``good + bad`` are good.

    Exact for populations of any size: the law is inverted from its mode by
    the ratio of neighbouring probabilities, which never overflows.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    spread = math.sqrt(drawn * (good / total) * (bad / total) * (total - drawn) / max(1, total - 1))
    reach = int(12 * spread) + 40
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    ratio = (good - k[:-1]) * (drawn - k[:-1]) / ((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    log_p = np.concatenate([[0.0], np.cumsum(np.log(ratio))])
    cumulative = np.cumsum(np.exp(log_p - log_p.max()))
    return int(k[min(len(k) - 1, np.searchsorted(cumulative, rng.random() * cumulative[-1], side="right"))])


def communication_matrix(block_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard, with exactly the given row and column sums."""
    rng = np.random.default_rng(seed)
    left, matrix = list(shard_rows), []
    for rows in block_rows:
        sent, after = [], sum(left)
        for shard, free in enumerate(left):
            after -= free
            sent.append(draw_hypergeometric(rng, free, after, rows))
            rows -= sent[-1]
            left[shard] -= sent[-1]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Deal ``rows`` uniformly to shards 0 to ``n_shards - 1`` whose counts differ by one at most.

    Returns ``row`` (a struct of all input columns, so no name can clash),
    ``shard`` and ``slot``, the row's place in its shard, gapless from 0.
    Repeated and null rows are rows like any other; an empty table gives no rows.
    """
    spark = rows.sparkSession
    keyed = stage(
        rows.select(
            F.struct("*").alias("row"),
            F.spark_partition_id().alias("block"),
            F.monotonically_increasing_id().alias("tie"),
            F.rand(seed).alias("first_key"),
            F.rand(seed + 1).alias("second_key"),
        ),
        "shard-rows",
    )
    blocks = sorted((r["block"], r["count"]) for r in keyed.groupBy("block").count().collect())
    total = sum(n for _, n in blocks)
    shard_rows = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    matrix = communication_matrix([n for _, n in blocks], shard_rows, seed)
    cuts = spark.createDataFrame(
        [(block, [int(c) for c in np.cumsum(sent)]) for (block, _), sent in zip(blocks, matrix)], "block int, cuts array<long>"
    )
    in_block = Window.partitionBy("block").orderBy("first_key", "tie")
    dealt = (
        keyed.withColumn("rank", F.row_number().over(in_block) - 1)
        .join(cuts, "block")
        .withColumn("shard", F.size(F.filter("cuts", lambda cut: cut <= F.col("rank"))))
    )
    buckets = max(1, math.ceil(total / n_shards / ROWS_PER_BUCKET))
    dealt = dealt.select("row", "shard", "tie", "second_key", F.floor(F.col("second_key") * buckets).alias("bucket"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "bucket").count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    in_bucket = Window.partitionBy("shard", "bucket").orderBy("second_key", "tie")
    return (
        dealt.withColumn("place", F.row_number().over(in_bucket) - 1)
        .join(starts, ["shard", "bucket"])
        .select("row", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"))
    )


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null) plus 16 for the row itself."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    documents = read_documents(spark, tables_dir).select(
        "doc_id",
        text_size(F.col("text")).alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    return shuffle_into_shards(documents, n_shards).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
