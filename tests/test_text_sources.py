"""Reading corpora and exported files from plain text."""

import os
from lexis.operators import indexing as ix
from lexis.sources import read_corpus_text
from lexis.sources.tables import spread


def test_read_corpus_folder(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(os.path.join(folder, "sub"))
    files = {"a b+c.txt": "zip zip 00", "sub/τέλος.txt": "Zip data", "empty.txt": ""}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    corpus = read_corpus_text(spark, folder, doc="name")
    names = {r.doc: r.text for r in corpus.collect()}
    assert names == {"a b+c.txt": "zip zip 00", "τέλος.txt": "Zip data", "empty.txt": ""}
    paths = {r.doc for r in read_corpus_text(spark, folder).collect()}
    assert paths == {os.path.join(folder, "a b+c.txt"), os.path.join(folder, "sub", "τέλος.txt"), os.path.join(folder, "empty.txt")}
    tf = {(r.term, r.doc): r.tf for r in ix.term_frequencies(corpus).collect()}
    assert tf[("zip", "a b+c.txt")] == 2


def test_a_table_with_many_rows_is_dealt_to_more_tasks(spark, scratch):
    spark.range(1000).coalesce(1).write.parquet(scratch + "/rows")
    table = spark.read.parquet(scratch + "/rows")
    dealt = spread(table, "id", rows_per_task=50)
    assert dealt.rdd.getNumPartitions() == 20 and dealt.count() == 1000
    assert spread(table, "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
