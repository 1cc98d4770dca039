"""Every run over a folder of tables agrees with its reference SQL in DuckDB."""

import pytest

from lexis.plans import runs
from lexis.plans.reference_sql import REFERENCE_SQL
from tests.comparing import differences, duckdb_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_run_matches_reference_sql(spark, tables, name):
    expected = duckdb_rows(tables, REFERENCE_SQL[name])
    got = spark_rows(getattr(runs, name)(spark, tables))
    assert differences(got, expected) == ""
