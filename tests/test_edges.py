"""Rare inputs that once gave wrong results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lexis.functions.lines import is_number
from lexis.operators import indexing, search
from lexis.sources.textio import read_corpus_text, read_index_text


def test_number_with_line_end_is_no_number(spark):
    rows = spark.createDataFrame([("1",), ("1\n",), ("1 ",), ("1.5",)], "v string")
    assert [r[0] for r in rows.select(is_number("v")).collect()] == [True, False, False, True]


def test_null_terms_count_as_none(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, ["a", "a", "b"])], "query_id long, terms array<string>")
    rows = rows.withColumn("asked_at", F.lit(dt.datetime(2011, 1, 1))).withColumn("backend", F.lit("batch"))
    assert {r.query_id: r.words for r in search.word_counts(rows).collect()} == {1: 0, 2: 0, 3: 2}


def test_log_weights_of_an_empty_corpus(spark):
    assert indexing.tf_idf_log(spark.createDataFrame([], "term string, doc string, tf long, df long"), 0).count() == 0


def test_lines_follow_file_order_whatever_the_sizes(spark, scratch):
    with open(f"{scratch}/part-1", "w") as out:
        out.write("word old-1,1\n")
    with open(f"{scratch}/part-2", "w") as out:
        out.write("filler x-1,1\n" * 2000 + "word new-1,1\n")
    for split in ("128m", "4k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        lines = read_index_text(spark, scratch).orderBy("line_id").collect()
        assert lines[0].line == "word old-1,1" and lines[-1].line == "word new-1,1"
        assert len({r.line_id for r in lines}) == 2002
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_empty_files_are_documents(spark, scratch):
    os.mkdir(f"{scratch}/in")
    for name, text in (("a b.txt", "one"), ("empty.txt", "")):
        with open(f"{scratch}/in/{name}", "w") as out:
            out.write(text)
    assert {r.doc: r.text for r in read_corpus_text(spark, f"{scratch}/in", "name").collect()} == {"a b.txt": "one", "empty.txt": ""}
