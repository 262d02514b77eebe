"""Bounded, repeatable samples of rows to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class NothingToLearn(ValueError):
    """The labelled rows cannot teach a model what it is to tell apart."""


def chosen_keys(rows: DataFrame, key: str, group: str | Column, per_group: int) -> DataFrame:
    """Distinct keys (column ``key``) of at most ``per_group`` rows of each group.

    The rows with the smallest hashed keys are taken, so the choice depends on
    the rows alone. Counts per group first set a hash limit that about twice
    the wanted rows pass; only those are ranked, whatever the group's size.
    """
    group = F.col(group) if isinstance(group, str) else group
    place = F.shiftrightunsigned(F.xxhash64(key), 12) / float(1 << 52)
    rows = rows.select(F.col(key).alias("key"), group.alias("group"), place.alias("place"))
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    few = rows.join(F.broadcast(sizes), "group").where(F.col("place") * F.col("size") <= 2 * per_group + 100)
    ranked = few.withColumn("n", F.row_number().over(Window.partitionBy("group").orderBy("place", "key")))
    return ranked.where(F.col("n") <= per_group).select(F.col("key").alias(key)).distinct()
