"""Turns of conversations in order, each conversation read by one task as a stream."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexis.llm.words import in_parts


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text by turn, nulls first; turns that share a number go by role, then text.

    Every conversation lies whole in one task, and sorting can spill, so a long one needs no memory of its size.
    """
    typed = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return typed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation of an ordered stream with its rows, which are read as they are asked for."""
    rows = (row for batch in batches for part in in_parts([batch]) for row in zip(*(column.to_pylist() for column in part.columns)))
    return groupby(rows, key=lambda row: row[0])
