"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("corpus_files", "index_lines", "score_lines", "term_cells", "search_requests")


def normalise(value):
    """A hashable, comparable form of a cell; doubles keep 12 significant digits."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df, session_tz_is_utc: bool = True) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def differences(spark_result: list[tuple], expected: list[tuple], limit: int = 5) -> str:
    """Empty when both sides hold the same rows; otherwise a short description."""
    got = Counter(tuple(normalise(v) for v in r) for r in spark_result)
    want = Counter(tuple(normalise(v) for v in r) for r in expected)
    if got == want:
        return ""
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (
        f"rows: spark {sum(got.values())}, sql {sum(want.values())}; "
        f"only in spark {extra}; only in sql {missing}"
    )
