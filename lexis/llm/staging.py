"""Tables that an operator writes between its steps.

A written table cuts lineage and fixes every random or order-dependent value,
so tasks that rerun after a lost executor read the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexis.session import new_run_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and return it read back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
