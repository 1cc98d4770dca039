"""Term-clustered Parquet tables.

Rows are range-partitioned and sorted on the clustering columns before the
write, so each file covers a narrow key range: Parquet min/max statistics then
let a term lookup skip every other file and row group. A term with a huge
posting list is split across files by the second clustering column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_clustered(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str] = ("term", "doc"),
    partitions: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` to ``path`` as Parquet clustered by ``cluster_by``.

    The default ``overwrite`` replaces earlier output wholly, so a rerun after a
    stop never appends to a half-written table.
    """
    cols = list(cluster_by)
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ranged.sortWithinPartitions(*cols).write.mode(mode).parquet(path)


def write_hits(hits: DataFrame, path: str) -> None:
    """Write the hits of many requests to ``path``, replacing earlier output.

    Requests for the same words repeat each hit many times in a row. Zstandard
    keeps such long runs in a few bytes, where Snappy needs some for each 64.
    """
    hits.write.mode("overwrite").option("compression", "zstd").parquet(path)
