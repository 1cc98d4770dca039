"""Parquet tables read with their declared schemas.

A folder of tables holds one ``<name>.parquet`` per table. Reading with the
declared schema (never inferring it) keeps plans stable and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

INDEX_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

SCORE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

TERM_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("terms", T.ArrayType(T.StringType())),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("backend", T.StringType()),
    ]
)

FILE_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "corpus_files": CORPUS_FILES_SCHEMA,
    "index_lines": INDEX_LINES_SCHEMA,
    "score_lines": SCORE_LINES_SCHEMA,
    "term_cells": TERM_CELLS_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "file_changes": FILE_CHANGES_SCHEMA,
}


ROWS_PER_TASK = 2_000


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Spread a written table whose splits are too few or hold too many rows for work on their texts.

    A Parquet file with one row group is read by one task, and what a task
    counts (the terms of its texts) grows with its rows. Such a table is dealt
    by a hash of ``key``, a column that hardly repeats, to at least as many
    tasks as run at once, of about ``rows_per_task`` rows each. Filters and
    column pruning still reach the scan below the exchange.
    """
    wanted = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted, key)


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_by: str | None = None) -> DataFrame:
    """Read one table of a folder with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(tables_dir, name))
    return spread(df, spread_by) if spread_by else df


def read_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text files to index: ``path`` is the document's identity, ``text`` its content.

    Tokenising is the heaviest per-row work, so a scan with too few splits is spread.
    """
    return read_table(spark, tables_dir, "corpus_files", spread_by="path")


def read_index_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of an exported text index with their position ``line_id``.

    Parsing posting lists is heavy per-row work, so a scan with too few splits is spread.
    """
    return read_table(spark, tables_dir, "index_lines", spread_by="line_id")


def read_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of saved search results with their position ``line_id``."""
    return read_table(spark, tables_dir, "score_lines")


def read_term_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versioned dump of the term store, one row per cell version."""
    return read_table(spark, tables_dir, "term_cells")


def read_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of keyword searches."""
    return read_table(spark, tables_dir, "search_requests")


def read_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of changes to the text files; ``text`` is the whole content after a change, null when deleted."""
    return read_table(spark, tables_dir, "file_changes", spread_by="change_id")
