"""Reading source tables by catalog name or by path, with declared schemas."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley import schemas


class SchemaMismatch(ValueError):
    """The stored schema of a table differs from the one the job declares."""


def _is_path(name_or_path: str) -> bool:
    return "/" in name_or_path or ":" in name_or_path or name_or_path.endswith(".parquet")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(stored: T.StructType, declared: T.StructType, what: str = "table") -> None:
    """Raise ``SchemaMismatch`` unless names and types match in order.

    Nullability is not compared: Parquet writers mark every column nullable.
    """
    if _shape(stored) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: stored schema {stored.simpleString()} does not match "
            f"declared {declared.simpleString()}"
        )


def scan_table(
    spark: SparkSession,
    name_or_path: str,
    declared: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table by catalog name or storage path, checking its schema.

    Rows come back exactly as stored: repeats, nulls and text untouched. The
    schema check runs on metadata only, before any data is read.
    """
    if _is_path(name_or_path):
        df = spark.read.format(fmt).load(name_or_path)
    else:
        df = spark.table(name_or_path)
    if declared is not None:
        check_schema(df.schema, declared, name_or_path)
        df = df.select(*[f.name for f in declared.fields])
    return df


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``, or from
    the catalog where ``tables_dir`` is the name of a database.

    Tables with a declared schema are checked against it.
    """
    declared = schemas.DECLARED.get(name) if check else None
    if not _is_path(tables_dir) and spark.catalog.databaseExists(tables_dir):
        return scan_table(spark, f"{tables_dir}.{name}", declared)
    return scan_table(spark, table_path(tables_dir, name), declared)


def scan_recursive(spark: SparkSession, path: str, declared: T.StructType | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Read every data file below ``path``, at any depth.

    Landing zones deliver files in nested folders (day, then hour, at varying
    depth). Recursive lookup reads them all and derives no partition column
    from folder names.
    """
    df = spark.read.format(fmt).option("recursiveFileLookup", "true").load(path)
    if declared is not None:
        check_schema(df.schema, declared, path)
    return df


def scan_partitions(spark: SparkSession, path: str, predicate, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table, keeping only the partitions ``predicate`` selects.

    ``predicate`` is a Column or SQL text over partition columns. It is first
    applied to the folder names (``column=value``), read with the types a read
    of the whole table would give them, so the files of other partitions are
    neither listed nor opened and the rows are those of a filtered plain read.
    """
    folders = _partition_folders(spark, path)
    names = [k for k, _ in folders[0][1]] if folders else []
    if not names:
        raise ValueError(f"{path} has no partition folders")
    columns = ", ".join(f"`{n}` string" for n in ["_folder", *names])
    found = spark.createDataFrame([(folder, *(v for _, v in values)) for folder, values in folders], columns)
    types = _partition_types(found, names)
    typed = found.withColumns({name: F.col(f"`{name}`").cast(kind) for name, kind in types.items()})
    chosen = [r["_folder"] for r in typed.where(predicate).select("_folder").collect()] or [folders[0][0]]
    reader = spark.read.format(fmt).option("basePath", path)
    stored = reader.load(chosen[0]).schema
    schema = T.StructType([f for f in stored if f.name not in types] + [T.StructField(*pair) for pair in types.items()])
    return reader.schema(schema).load(chosen).where(predicate)


# Types that Spark tries in turn for the values of a partition column.
_PARTITION_TYPES = (T.IntegerType(), T.LongType(), T.DecimalType(38, 0), T.DoubleType(), T.DateType())


def _partition_types(folders: DataFrame, names: list[str]) -> dict[str, T.DataType]:
    """The type of each partition column: the first that all its values fit."""
    spark = folders.sparkSession
    if spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled") != "true":
        return dict.fromkeys(names, T.StringType())
    moment = T.TimestampNTZType() if spark.conf.get("spark.sql.timestampType") == "TIMESTAMP_NTZ" else T.TimestampType()
    kinds = [*_PARTITION_TYPES, moment]
    # A decimal stands for whole numbers beyond 64 bits only, a date has no time.
    shape = {2: "^[+-]?[0-9]+$", 4: "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"}

    def fits(name: str, i: int):
        value = F.col(f"`{name}`")
        good = value.try_cast(kinds[i]).isNotNull() & (value.rlike(shape[i]) if i in shape else F.lit(True))
        return F.every(value.isNull() | good).alias(f"{name}.{i}")

    facts = folders.agg(*[fits(n, i) for n in names for i in range(len(kinds))], *[F.count(f"`{n}`").alias(n) for n in names]).first()
    first = lambda n: next((kind for i, kind in enumerate(kinds) if facts[f"{n}.{i}"]), T.StringType())
    return {n: first(n) if facts[n] else T.StringType() for n in names}


def _partition_folders(spark: SparkSession, path: str) -> list[tuple[str, list[tuple[str, str | None]]]]:
    """Each innermost partition folder with its columns and values."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path_of(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, pattern, first = [], path.rstrip("/"), path_of(path)
    while inner := [s.getPath() for s in files.listStatus(first) if s.isDirectory() and "=" in s.getPath().getName()]:
        pattern, first = pattern + "/*=*", inner[0]
    depth = pattern.count("/*=*")
    for status in files.globStatus(path_of(pattern)) if depth else []:
        folder = status.getPath().toString()
        pairs = [part.split("=", 1) for part in folder.split("/")[-depth:]]
        found.append((folder, [(k, None if v == "__HIVE_DEFAULT_PARTITION__" else unquote(v)) for k, v in pairs]))
    return found
