"""Every query with reference SQL gives the same rows as DuckDB running it."""

import pytest

from parley.plans import queries as Q
from parley.plans.sql import reference_sql
from tests.compare import diff, duckdb_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, name, scale, sf001):
    tables_dir = sf001.replace("sf0.01", scale)
    df = getattr(Q, name)(spark, tables_dir)
    cols, expected = duckdb_rows(SQL[name], tables_dir)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
