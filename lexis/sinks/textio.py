"""Text sinks: one row, one line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one string column as text lines under ``path``, replacing earlier output."""
    lines.select(column).write.mode(mode).text(path)


def write_scores_text(scores: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``doc<TAB>score`` lines, the score printed as the JVM prints a double."""
    line = F.concat_ws("\t", F.col("doc").cast("string"), F.col("score").cast("string"))
    scores.select(line.alias("line")).write.mode(mode).text(path)


def write_ranking_text(ranking: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the single ranking line (one row, column ``value``) as one text file."""
    ranking.coalesce(1).write.mode(mode).text(path)
