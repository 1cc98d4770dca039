"""Joining many rows per key with one row per key when a few keys are hot.

The most common term can hold a third of all postings. A plain join on the
term sends all of them to one task. Here a key with more than ``hot_rows`` rows
gets one salt per ``hot_rows``: its big-side rows are spread over the salts by a
hash of another column, and its per-key rows are copied once per salt. Other
keys keep a single salt and join as usual.

The hot keys are broadcast to flag the big side. Their number is at most
the number of joined rows / ``hot_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000_000


def join_per_key(
    big: DataFrame,
    per_key: DataFrame,
    key: str | Sequence[str],
    size: str,
    spread_by: str,
    how: str = "inner",
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Join ``big`` (many rows per ``key``) with ``per_key`` (few rows per key).

    ``per_key[size]`` is the number of joined rows of the key, the same in all
    rows of a key; ``spread_by`` is a ``big`` column that varies within a key (a
    document id). ``how`` is ``inner`` or ``left``. Each ``big`` row lands on
    exactly one salt and each ``per_key`` row is copied to every salt of its
    key, so the result equals the plain join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    salts = F.ceil(F.col(size) / F.lit(hot_rows)).cast("long")
    hot = per_key.where(F.col(size) > hot_rows).select(*keys, salts.alias("_salts")).distinct()
    flagged = big.join(F.broadcast(hot), keys, "left")
    salt = F.when(F.col("_salts").isNotNull(), F.pmod(F.xxhash64(F.col(spread_by)), F.col("_salts"))).otherwise(F.lit(0))
    salted_big = flagged.withColumn("_salt", salt.cast("long")).drop("_salts")
    last = F.when(F.col(size) > hot_rows, salts - 1).otherwise(F.lit(0)).cast("long")
    salted_small = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
