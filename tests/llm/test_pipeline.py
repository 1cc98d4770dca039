"""The stages of the corpus pipeline on odd rows with extra columns. All texts are made up for the tests."""

import random

import pytest

from corpus_pipeline import STAGES, run

RNG = random.Random(4)
WORDS = [[f"w{RNG.randrange(9999)}" for _ in range(60)] for _ in range(8)]
TEXTS = [" ".join(words) for words in WORDS]
ROWS = [
    (1, TEXTS[0]), (2, TEXTS[0]), (3, TEXTS[0] + " more"), (4, TEXTS[1]), (4, TEXTS[1]), (4, TEXTS[2]), (5, None), (6, None), (6, None), (7, ""),
    (None, TEXTS[3]), (None, TEXTS[3]), (None, TEXTS[4]), (0, TEXTS[4]), (8, TEXTS[5] + " mail me: a.b@example.org"), (9, " ".join(WORDS[6] * 300)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(*row, "x", 1, 2.5, "y") for row in ROWS]
    spark.createDataFrame(rows, "doc_id long, text string, kept_key string, found_key int, key double, row string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, TEXTS[5]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (4, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows_of(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_stages_keep_what_they_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(STAGES)
    assert rows_of(stages["toxicity"](spark, docs, tables)) == sorted(ROWS, key=repr)
    kept = stages["near duplicates"](spark, docs, tables)
    alone = [(1, TEXTS[0]), (4, TEXTS[1]), (4, TEXTS[2]), (5, None), (6, None), (7, ""), (None, TEXTS[3]), (0, TEXTS[4]), ROWS[-2], ROWS[-1]]
    assert kept.columns == docs.columns and rows_of(kept) == sorted(alone, key=repr)
    clean = stages["decontamination"](spark, docs, tables)
    assert clean.columns == docs.columns and rows_of(clean) == sorted((r for r in ROWS if r[0] != 8), key=repr)
    masked = stages["personal data"](spark, docs, tables)
    assert masked.columns == docs.columns and (8, TEXTS[5] + " mail me: <EMAIL>") in rows_of(masked) and masked.count() == len(ROWS)
    for name, apply in STAGES:
        assert apply(spark, docs.where("false"), tables).count() == 0, name


def test_whole_pipeline(spark, tables):
    assert {r.doc_id for r in run(spark, tables).collect()} == {0, 1, 4, 5, 6, 7, 9, None}
