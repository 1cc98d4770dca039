"""Packing documents into training sequences by length patterns.

Only the histogram of piece lengths reaches the driver. The plan made from it
says where the n-th piece of each length goes, and every piece finds its place
from its own rank, so no sequence is ever assembled in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.llm.patterns import Placement
from lexis.llm.staging import read_documents, stage
from lexis.llm.tokens import cut, document_ids

CAPACITY = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, block int, nth long"


def cut_documents(documents: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of every document with their checksums; ``nth`` counts equal lengths within a block."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = document_ids(text, tokenizer_dir)
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start : start + length].tobytes()), block, seen[length]))
                    seen[length] += 1
            found = pd.DataFrame(rows, columns=[field.split()[0] for field in PIECES.split(", ")])
            yield found.astype({"doc_id": "Int64"})

    narrow = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInPandas(pieces, PIECES)


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Put every document into sequences of at most ``capacity`` tokens.

    ``documents`` needs doc_id and text; other columns are ignored. A document
    is its ids and a separator, so a null or empty text has length 1. Longer
    ones are cut and lose nothing. Returns one row per piece: doc_id, piece,
    start, length, ids_crc32, sequence_id and offset. Repeated rows and null
    ids are packed like any other row; an empty table gives no rows.
    """
    pieces = stage(cut_documents(documents, capacity, tokenizer_dir), "pieces")
    per_block = pieces.groupBy("length", "block").count()
    counts = {r["length"]: r["n"] for r in per_block.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = Placement(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_block.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return (
        pieces.join(firsts, ["length", "block"])
        .withColumn("place", place("length", F.col("first") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )


def pack_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` table lies in sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, tables_dir))
