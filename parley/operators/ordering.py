"""Global ordering without funnelling every row through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.joins import HOT_KEY_ROWS, heavy_keys
from parley.runtime import broadcast_if_small, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def global_rank(df: DataFrame, key: str, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1 for the smallest ``key``, 2 for the next, and so on.

    ``key`` must be unique. A window over the whole frame would put every row
    in one task; instead the keys are range-partitioned and sorted within
    their partitions, each row's place inside its partition is read from its
    generated id, and partition sizes (one row per partition) give the
    offsets. The numbered keys are materialised once so that both reads see
    the same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = (
        df.select(key)
        .repartitionByRange(n, F.col(key))
        .sortWithinPartitions(key)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    keys = materialize(
        keys.select(
            key,
            F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
            (F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
        )
    )
    sizes = keys.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranks = keys.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + F.col("_local") + 1).alias(name)
    )
    return df.join(ranks, key)


def in_ranked_order(df: DataFrame, key: str, name: str = "rank", keys: DataFrame | None = None,
                    partitions: int | None = None) -> DataFrame:
    """The rows in ascending order of the unique ``key``, with their rank from 1.

    The rows move once. Approximate quantiles of the keys part them into ranges
    and the exact number of keys in each gives its first rank; both need the
    keys alone, which ``keys`` may give where computing the rows is costly. Then
    every row is sent straight to its range's partition and sorted there.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = (df if keys is None else keys).select(key)
    cuts = keys.agg(F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    bounds = F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<bigint>")

    def halve(at, _):
        middle = F.floor((at["low"] + at["high"]) / 2).cast("int")
        right = F.struct((middle + 1).alias("low"), at["high"].alias("high"))
        left = F.struct(at["low"].alias("low"), middle.alias("high"))
        return F.when(at["low"] >= at["high"], at).when(F.get(bounds, middle) <= F.col(key), right).otherwise(left)

    whole = F.struct(F.lit(0).alias("low"), F.size(bounds).alias("high"))
    part = F.aggregate(F.sequence(F.lit(0), F.lit(len(cuts).bit_length())), whole, halve, lambda at: at["low"])
    sizes = {r[0]: r[1] for r in keys.groupBy(part.alias("part")).count().collect()}  # one for each partition
    firsts = [sum(size for p, size in sizes.items() if p < i) for i in range(len(set(cuts)) + 1)]
    rows = df.withColumn("_part", part).repartitionById(len(firsts), F.col("_part")).sortWithinPartitions(key)
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return rows.withColumn(name, F.get(F.lit(firsts), F.col("_part")) + local + 1).drop("_part")


def _range_number(df: DataFrame, group: str, order: list, name: str, partitions: int) -> DataFrame:
    """Row numbers within ``group`` for rows of a few very large groups.

    The rows are range-partitioned on (group, order), which spreads one group
    over many tasks, and sorted within each partition. A row's place in its
    partition comes from its generated id; one small table, a row per
    (partition, group) holding the first place and the count, gives each
    partition's offset within the group. It is broadcast, being bounded by
    the number of large groups times the number of partitions.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    ranged = df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ranged = materialize(
        ranged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
    )
    spans = ranged.groupBy("_part", group).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = ranged.join(F.broadcast(spans), ["_part", group])
    number = (F.col("_local") - F.col("_first") + F.col("_offset") + 1).cast("int")
    return numbered.withColumn(name, number).select(*df.columns, name)


def number_within(df: DataFrame, group: str, order: list, name: str, hot_rows: int = HOT_KEY_ROWS,
                  partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` in ``order`` (a list of
    sort Columns). Rows equal in group and every order column must be equal
    rows, so that the numbering is fixed.

    Ordinary groups use a window, one task per group. Groups with more than
    ``hot_rows`` rows, found by a count aggregated map-side, are numbered by
    ``_range_number`` instead, so that no task holds a whole busy group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    hot = heavy_keys(df, group, hot_rows)
    if hot.limit(1).count() == 0:
        return df.withColumn(name, F.row_number().over(w).cast("int"))
    hot = broadcast_if_small(hot)
    cold = df.join(hot, group, "left_anti").select(*df.columns)
    cold = cold.withColumn(name, F.row_number().over(w).cast("int"))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = _range_number(df.join(hot, group, "left_semi").select(*df.columns), group, order, name, n)
    return cold.unionByName(heavy)
