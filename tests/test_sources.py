"""Reading tables: declared schemas and caller SQL."""

import os

import pytest

from parley.schemas import PHRASES
from parley.sources import extract_sql
from parley.sources.tables import SchemaMismatch, scan_partitions, scan_recursive, scan_table


def test_declared_schema_is_checked(spark, sf001):
    path = os.path.join(sf001, "phrases.parquet")
    assert scan_table(spark, path, PHRASES).count() > 0
    with pytest.raises(SchemaMismatch):
        scan_table(spark, os.path.join(sf001, "dialogs.parquet"), PHRASES)


def test_catalog_name_and_path_give_same_rows(spark, sf001):
    path = os.path.join(sf001, "phrases.parquet")
    spark.read.parquet(path).createOrReplaceTempView("phrases_by_name")
    a = scan_table(spark, "phrases_by_name", PHRASES).collect()
    b = scan_table(spark, path, PHRASES).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_sql_failures_are_told_apart(spark):
    with pytest.raises(extract_sql.ExtractSyntaxError):
        extract_sql.custom_sql_extract(spark, "SELEC 1")
    with pytest.raises(extract_sql.ExtractMissingObject):
        extract_sql.custom_sql_extract(spark, "SELECT * FROM no_such_table_here")
    with pytest.raises(extract_sql.ExtractMissingObject):
        extract_sql.custom_sql_extract(spark, "SELECT no_such_column FROM range(1)")
    with pytest.raises(extract_sql.ExtractError) as info:
        extract_sql.custom_sql_extract(spark, "SELECT :a + 1", {"b": 1})
    assert not isinstance(info.value, (extract_sql.ExtractSyntaxError, extract_sql.ExtractMissingObject))


def test_parameters_are_bound_not_pasted(spark):
    # A made-up hostile value: quotes cannot change the query.
    value = "x' OR '1'='1"
    rows = extract_sql.custom_sql_extract(spark, "SELECT id FROM range(3) WHERE :v = 'x'", {"v": value}).collect()
    assert rows == []


def test_failures_while_the_query_runs(spark):
    with pytest.raises(extract_sql.ExtractError, match="failed"):
        extract_sql.custom_sql_extract(spark, "SELECT raise_error('stop') AS a FROM range(3)", run=True)


def test_only_selected_partitions_are_listed(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(40).selectExpr("id", "id % 5 AS a", "date'2026-01-01' + int(id % 2) AS b").write.partitionBy("a", "b").parquet(path)
    got = scan_partitions(spark, path, "a >= 3 AND b = date'2026-01-02'")
    assert len(got.inputFiles()) == len([f for a in (3, 4) for f in (tmp_path / f"t/a={a}/b=2026-01-02").glob("*.parquet")])
    assert {r.id for r in got.collect()} == {i for i in range(40) if i % 5 >= 3 and i % 2}
    none = scan_partitions(spark, path, "a > 9")
    assert none.columns == got.columns and none.count() == 0


@pytest.mark.parametrize("values, predicate", [
    ("id", "part >= '9'"), ("id", "part BETWEEN 9 AND 11"), ("id * 10000000000", "part > 20000000000"),
    ("id / 4", "part < 2.5"), ("concat('v ', id)", "part > 'v 2'"), ("date'2026-01-01' + int(id)", "part >= date'2026-01-09'"),
    ("if(id % 2 = 0, id, null)", "part IS NULL OR part > 9"), ("if(id = 3, 'x', string(id))", "part > '2'"),
    ("timestamp'2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, id)", "part >= timestamp'2026-01-01 09:00:00'"),
    ("id % 2 = 0", "part = 'true'"),
])
def test_partitions_are_chosen_as_a_plain_read_filters(spark, tmp_path, values, predicate):
    path = str(tmp_path / "t")
    spark.range(24).selectExpr("id", f"cast({values} AS string) AS part").write.partitionBy("part").parquet(path)
    got, plain = scan_partitions(spark, path, predicate), spark.read.parquet(path).where(predicate)
    assert got.dtypes == plain.dtypes
    assert sorted(got.collect()) == sorted(plain.collect()) and plain.count()
    assert len(got.inputFiles()) == plain.select("_metadata.file_path").distinct().count()


def test_recursive_scan_refuses_another_schema(spark, sf001):
    with pytest.raises(SchemaMismatch):
        scan_recursive(spark, os.path.join(sf001, "dialogs.parquet"), PHRASES)
