"""Readers for plain-text inputs: a folder of documents, and index or score
lines written as text files (one line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def read_corpus_text(spark: SparkSession, path: str, doc: str = "path") -> DataFrame:
    """Read every file under ``path`` (sub-folders included) whole, one row per
    file: ``doc, text``.

    ``doc`` is the file's full path (``"path"``) or its base name (``"name"``).
    Names may repeat across folders, so the path is the safe identity. Spark
    reports file locations URL-encoded; they are decoded here. An empty
    file has an empty text: Spark's scan skips it, but its listing has it.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    location = F.regexp_replace("_location", "^file:/+", "file:/")
    read = files.select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("_location")).withColumn("_location", location)
    listed = spark.createDataFrame([(name,) for name in files.inputFiles()], "_location string").withColumn("_location", location)
    raw = listed.join(read, "_location", "left").withColumn("text", F.coalesce("text", F.lit("")))
    decoded = F.url_decode(F.replace(F.col("_location"), F.lit("+"), F.lit("%2B")))
    if doc == "name":
        ident = F.regexp_extract(decoded, r"([^/]*)$", 1)
    else:
        ident = F.regexp_replace(decoded, r"^file:", "")
    return raw.select(ident.alias("doc"), "text")


def read_index_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported text index as raw lines ``line_id, source, line``.

    ``line_id`` orders lines by file path and position in the file, however
    Spark splits and schedules the files, so a later line of the same term
    counts as newer. The ids are unique but not consecutive.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)).alias("_place"),
    )
    # One row per split of a file: their number is that of the scan's tasks or a small multiple.
    splits = raw.select("source", "_start").distinct()
    order = Window.orderBy("source", "_start")
    numbered = splits.select("source", "_start", F.row_number().over(order).cast("long").alias("_split"))
    line_id = F.shiftleft("_split", _LOCAL_BITS) + F.col("_place")
    return raw.join(numbered, ["source", "_start"]).select(line_id.alias("line_id"), "source", "line")


def read_scores_text(spark: SparkSession, path: str) -> DataFrame:
    """Read saved search results as raw lines ``line_id, source, line``."""
    return read_index_text(spark, path)
