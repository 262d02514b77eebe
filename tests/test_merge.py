"""Merging into the mart: old or new content, never a mixture."""

import pytest
from pyspark.sql import functions as F

from parley.sources.sinks import upsert_mart
from parley.sources.tables import load

COLUMNS = "dialog_id long, v string"


@pytest.fixture(params=["path", "table"])
def target(request, spark, tmp_path):
    folder = str(tmp_path / "mart")
    spark.createDataFrame([(1, "old"), (2, "old")], COLUMNS).write.parquet(folder)
    if request.param == "path":
        yield folder
    else:
        spark.sql(f"CREATE TABLE merge_test USING parquet LOCATION '{folder}'")
        yield "merge_test"
        spark.sql("DROP TABLE merge_test")


def content(spark, target):
    rows = spark.read.parquet(target) if "/" in target else spark.table(target)
    return sorted(tuple(r) for r in rows.collect())


def test_failed_merge_keeps_the_old_content(spark, target):
    ids = spark.createDataFrame([(1,), (3,)], "dialog_id long")
    new = spark.createDataFrame([(1, "new"), (3, "new")], COLUMNS)
    broken = new.withColumn("v", F.when(F.col("dialog_id") == 3, F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        upsert_mart(spark, target, broken, ids).count()
    assert content(spark, target) == [(1, "old"), (2, "old")]
    for _ in range(2):  # merging again changes nothing
        upsert_mart(spark, target, new, ids)
        assert content(spark, target) == [(1, "new"), (2, "old"), (3, "new")]


def test_tables_are_read_from_a_database(spark, tmp_path):
    spark.createDataFrame([(1, "x")], COLUMNS).write.parquet(str(tmp_path / "t"))
    spark.sql(f"CREATE TABLE default.read_test USING parquet LOCATION '{tmp_path}/t'")
    try:
        assert load(spark, "default", "read_test").count() == 1
    finally:
        spark.sql("DROP TABLE default.read_test")
