"""Picking rows by a list of keys without moving all rows.

A join on the key would shuffle whole texts to learn that most are not listed.
A bitmap of the listed keys tells that where the rows are; only the rest is joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexis.llm.staging import stage

# The bitmap has two marks for each key and, up to its largest size (16 MB), this many bits.
# Longer lists than that fill it up, and more rows are joined in vain.
BITS_PER_KEY, MOST_BITS = 16, 1 << 27


@dataclass
class KeyMarks:
    """A bitmap that marks every listed key, and by chance a few others; null is a key like any other."""

    bits: np.ndarray

    @classmethod
    def of(cls, listed: DataFrame) -> KeyMarks:
        """The marks of all keys in the only column of ``listed``."""
        found = cls(np.zeros(max(8, min(MOST_BITS, 1 << (BITS_PER_KEY * listed.count()).bit_length()) // 8), np.uint8))
        marks = listed.select(F.explode(F.array(*found.places(F.col(listed.columns[0])))).alias("place"))
        words = marks.groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
        found.bits.view(np.int64)[words["word"].to_numpy()] = words["bits"].to_numpy()
        return found

    def places(self, key: Column) -> list[Column]:
        """The two bits that stand for a key."""
        return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(8 * len(self.bits))) for seed in (1, 2)]

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether both bits of each key are marked."""
        one, other = ((self.bits[place // 8] >> (place % 8)) & 1 for place in (first, second))
        return (one & other).astype(bool)


def split_listed(rows: DataFrame, key: Column, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` is surely not in ``listed``, and the others as (row, key), to be joined."""
    keyed = rows.select(F.struct("*").alias("row"), key.alias("key"))
    marks = KeyMarks.of(listed)

    @F.pandas_udf("boolean")
    def marked(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(marks.has(first.to_numpy(), second.to_numpy()))

    maybe = marked(*marks.places(F.col("key")))
    return keyed.where(~maybe).select("row.*"), keyed.where(maybe)


def drop_listed(rows: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """``rows`` without those whose ``key`` is in the only column of ``listed``."""
    listed = stage(listed.toDF("key").distinct(), "listed")
    others, doubtful = split_listed(rows, key, listed)
    return others.union(doubtful.join(listed, "key", "left_anti").select("row.*"))
