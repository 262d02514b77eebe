"""Mixing sources to target weights, fair at every point of the result.

Each source's texts form blocks of equal size. As in Pfair scheduling, a
source of weight w may place its j-th block from slot j / w on and must have
placed it by slot (j + 1) / w; of the blocks released, the one due first takes
the next slot. So at every slot each source is less than one block away from
its share. The weights are exact and blocks are numbered over the whole run,
so this holds however long it is. Where a source ends, its slots go to the
others by their weights, which moves their later releases and deadlines.

Sources too many to be listed share one row of blocks. In it texts stand by
the same rule: each is due when its source, served at its own weight, gets there.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.runtime import broadcast_if_small, materialize

REST = "\0rest"  # stands for all sources without a weight of their own
NONE = "\0none"  # stands for rows whose source is null


def timetable(weights: dict[str, float], blocks: dict[str, int] | None = None) -> dict[str, list[int]]:
    """The slots, from 0 on, that each source's blocks take.

    ``blocks`` says how many each source has. By default they are about 1,000,
    the weights in whole blocks. One short step places each block.
    """
    weights = {s: w for s, w in weights.items() if w > 0}
    if not weights:
        raise ValueError("mixing needs a positive weight")
    if blocks is None:
        weights = blocks = {s: max(1, round(1000 * w / sum(weights.values()))) for s, w in weights.items()}
    names = [s for s in weights if blocks.get(s)]
    if not names:
        return {}
    weight, many = np.array([weights[s] for s in names], float), np.array([blocks[s] for s in names])
    # with each source served at its weight until it ends, ``filled`` slots have passed at ``times``
    ends = many / weight
    order = np.argsort(ends)
    times = np.concatenate([[0], ends[order]])
    filled = np.concatenate([[0], np.cumsum(np.diff(times) * np.cumsum(weight[order][::-1])[::-1])])
    source = np.repeat(np.arange(len(names)), many)
    number = np.arange(len(source)) - np.repeat(np.cumsum(many) - many, many)
    release = np.interp(number / weight[source], times, filled)
    due = np.interp((number + 1) / weight[source], times, filled).tolist()
    waiting = np.argsort(release, kind="stable")
    released = np.searchsorted(release[waiting], np.arange(len(source)) + 1e-6, "right").tolist()
    waiting, ready, taken, slots = waiting.tolist(), [], 0, np.empty(len(source), np.int64)
    for slot, until in enumerate(released):
        for block in waiting[taken:until]:
            heapq.heappush(ready, (due[block], block))
        taken = until
        slots[heapq.heappop(ready)[1]] = slot
    return {s: at.tolist() for s, at in zip(names, np.split(slots, np.cumsum(many)[:-1]))}


def tempered_weights(docs: DataFrame, power: float = 0.5, most: int = 500, source: str = "source", text: str = "text") -> dict[str, float]:
    """Weights that grow as a power below 1 of each source's bytes, so that
    large sources do not crowd out small ones. The ``most`` largest sources and
    ``NONE`` are listed; ``REST`` has the sum of all other sources' weights."""
    sizes = docs.groupBy(F.coalesce(F.col(source), F.lit(NONE)).alias("s")).agg(F.sum(F.octet_length(text)).alias("n"))
    sizes = materialize(sizes.withColumn("w", F.pow(F.greatest(F.coalesce("n", F.lit(1)), F.lit(1)), F.lit(power))))
    top = sizes.orderBy(F.col("s") != NONE, F.desc("n"), "s").limit(most + 1).collect()
    weights = {r.s: r.w for r in top}
    rest = sizes.where(~F.col("s").isin(list(weights))).agg(F.sum("w").alias("w")).first().w
    return {**weights, REST: rest or min(weights.values(), default=1.0)}


def mix_sources(docs: DataFrame, weights: dict[str, float], block_bytes: int = 1 << 20, key: str = "doc_id",
                source: str = "source", text: str = "text", power: float = 0.5) -> DataFrame:
    """Put all rows in an order in which every source keeps its weight.

    Returns ``docs`` in that order, with ``mix_slot`` and ``mix_offset`` (the
    bytes before the row that share its weight) added to sort by again. Within
    a source rows are shuffled by a hash. No row is dropped: when a source ends,
    the others keep their proportions. Sources without a weight, and null if
    ``NONE`` has none, share that of ``REST`` or else the smallest, each by the
    given ``power`` of its bytes. Columns of the two names are replaced. Rows
    with the same key stay together; a row without one is placed by its text.
    """
    spark = docs.sparkSession
    weights = {s: w for s, w in weights.items() if w > 0}
    if not weights:
        raise ValueError("mixing needs a positive weight")
    weights = {REST: min(weights.values()), **weights}
    docs = docs.drop("mix_slot", "mix_offset")
    name = F.coalesce(F.col(source), F.lit(NONE))
    lane = F.when(name.isin([s for s in weights if s != REST]), name).otherwise(REST)
    own = F.when(F.col(key).isNotNull(), F.xxhash64(key, F.lit("mix"))).otherwise(F.xxhash64(source, text))
    place = F.shiftrightunsigned(own, 1)
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    rows = materialize(docs.select(
        own.alias("_key"), name.alias("_source"), lane.alias("_lane"), place.alias("_place"), size.cast("long").alias("_size")
    ))
    slices = max(16, rows.count() // 50_000)
    sizes = rows.groupBy("_lane").agg(F.sum("_size").alias("n")).collect()
    rows = rows.withColumn("_slice", F.floor((F.col("_place").cast("double") / float(1 << 63)) * slices))
    rows = _with_offsets(rows, "_source", "_place")
    # due somewhere inside the row, or all sources would start with one at once
    inside = F.col("_size") * (F.col("_place") % 65536 + 1) / 65536
    rows = rows.withColumn("_due", (F.col("_offset") + inside) / F.pow("_total", F.lit(power))).drop("_offset", "_total")
    # ever fewer sources are left, so no slice of equal ratio holds more than its part
    rows = materialize(rows.withColumn("_slice", F.floor(F.log("_due") * slices)))
    rows = _with_offsets(rows, "_lane", "_due").withColumnRenamed("_offset", "mix_offset")
    rows = rows.withColumn("_block", F.floor(F.col("mix_offset") / block_bytes))
    slots = timetable(weights, {r["_lane"]: -(-r.n // block_bytes) for r in sizes})
    table = pa.table({
        "_lane": pa.array([s for s, at in slots.items() for _ in at], pa.string()),
        "_block": pa.array([i for at in slots.values() for i in range(len(at))], pa.int64()),
        "mix_slot": pa.array([slot for at in slots.values() for slot in at], pa.int64()),
    })
    rows = rows.join(broadcast_if_small(spark.createDataFrame(table)), ["_lane", "_block"])
    placed = rows.groupBy("_key").agg(F.min(F.struct("mix_slot", "mix_offset")).alias("_at"))  # repeated keys stay together
    mixed = docs.join(placed, own == F.col("_key")).select(*docs.columns, "_at.*")
    order = ["mix_slot", "mix_offset"]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartitionByRange(partitions, *order).sortWithinPartitions(*order)


def _with_offsets(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``_offset``, the bytes of the row's group before it, and ``_total``,
    those of the whole group. Running sums are taken inside slices of a group,
    which stay small however large it is."""
    whole = Window.partitionBy(group)
    before = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_slice").agg(F.sum("_size").alias("_n"))
    starts = starts.select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(whole).alias("_total"))
    within = Window.partitionBy(group, "_slice").orderBy(order, "_key", "_size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0))).join(starts, [group, "_slice"])
    return rows.withColumn("_offset", F.col("_start") + F.col("_before")).drop("_slice", "_start", "_before")
