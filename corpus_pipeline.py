"""Prepares a table of documents for training: filter, deduplicate, decontaminate, mask, pack.

Each stage reads what the one before it wrote. All but the last return the
columns of ``documents``; the last returns where each piece of text lies in the
training sequences. Rows without an id and rows that repeat one are told apart
by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.decontamination import find_contamination
from lexis.llm.listed import drop_listed, split_listed
from lexis.llm.near_duplicates import group_near_duplicates
from lexis.llm.packing import pack_documents
from lexis.llm.personal_data import find_spans, mask_spans
from lexis.llm.quality_rules import let
from lexis.llm.staging import read_documents, stage
from lexis.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def row_key() -> Column:
    """Identifies a row by id and text; rows that share it are equal in both."""
    return F.xxhash64("doc_id", "text")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = fit_toxicity(docs, _table(spark, sf_dir, "labels"))
    return docs.where(score_toxicity(docs, model) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = group_near_duplicates(docs.select(row_key().alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    rows = docs.select(row_key().alias("key"), "doc_id").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    members = stage(groups.distinct().join(rows, "key"), "members")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    kept = members.groupBy("component_id").agg(smallest["key"].alias("kept"))
    # Most rows are alone in their group and stay where they are.
    judged = members.join(kept, "component_id").where("copies > 1 or key <> kept").select("key", (F.col("key") == F.col("kept")).alias("stays"))
    judged = stage(judged, "judged")
    others, doubtful = split_listed(docs, row_key(), judged.select("key"))
    return others.union(doubtful.join(judged.where("not stays"), "key", "left_anti").dropDuplicates(["key"]).select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_contamination(docs.select(row_key().alias("doc_id"), "text"), _table(spark, sf_dir, "benchmark"))
    return drop_listed(docs, row_key(), found.select("doc_id"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    masked = docs.withColumn("text", let(find_spans(docs), lambda spans: mask_spans(F.col("text"), spans)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
