"""Salted joins give the same rows as plain joins, hot keys included."""

from pyspark.sql import functions as F

from lexis.operators.skew import join_per_key


def test_salted_join_equals_plain_join(spark):
    # One hot key with most rows, a few cold keys, and a key without a per-key row.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") < 2500, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("term"),
        F.col("id").cast("string").alias("doc"),
    )
    big = big.unionByName(spark.createDataFrame([("lonely", "x")], "term string, doc string"))
    per_key = big.groupBy("term").agg(F.count(F.lit(1)).alias("n")).where(F.col("term") != "lonely")
    for how in ("inner", "left"):
        plain = sorted(map(tuple, big.join(per_key, "term", how).select("term", "doc", "n").collect()))
        salted = join_per_key(big, per_key, "term", size="n", spread_by="doc", how=how, hot_rows=100)
        assert sorted(map(tuple, salted.select("term", "doc", "n").collect())) == plain


def test_salted_join_with_several_rows_per_key(spark):
    big = spark.range(0, 1000).select(
        F.when(F.col("id") < 900, F.lit("hot")).otherwise(F.lit("cold")).alias("term"),
        F.col("id").cast("string").alias("doc"),
    )
    leads = spark.createDataFrame(
        [(1, "hot", 900), (2, "hot", 900), (3, "cold", 100), (4, "none", 0)], "query_id long, term string, n long"
    )
    plain = sorted(map(tuple, big.join(leads, "term").select("query_id", "doc").collect()))
    salted = join_per_key(big, leads, "term", size="n", spread_by="doc", hot_rows=50)
    assert sorted(map(tuple, salted.select("query_id", "doc").collect())) == plain
    assert len(plain) == 1900
