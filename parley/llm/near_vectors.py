"""Near-duplicate embeddings by a dual traversal of a cover tree.

The tree has nested levels of centres whose spacing halves from level to
level. Its centres come from a bounded sample; every vector then belongs to
its nearest leaf, and the covering radii are those of all vectors. Two nodes
can hold a linked pair only if their centres are no further apart than both
radii and the linking distance together. Walking down pairs of nodes by this
rule leaves the pairs of leaves whose vectors are compared, in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.components import connected_components
from parley.llm.samples import chosen_keys
from parley.runtime import materialize

MEMBERS, VISITORS = 2048, 32_768  # vectors of either side in a block
HOST, OUTER, INNER = 0, 1, 2  # a leaf's own vectors, and those they meet from other leaves and from theirs
_NONE = np.iinfo(np.int64).max


class CoverTree:
    """Centres by level; ``parents[i]`` gives each centre of level i + 1 its own in level i."""

    def __init__(self, points: np.ndarray, finest: float, most: int = 512):
        chosen, radius = [0], 2.0
        self.levels, self.parents = [np.array(chosen)], []
        far = np.linalg.norm(points - points[0], axis=1)
        while radius > finest and len(chosen) < most:
            radius /= 2
            while far.max() > radius and len(chosen) < most:  # the farthest point becomes a centre
                chosen.append(int(far.argmax()))
                far = np.minimum(far, np.linalg.norm(points - points[chosen[-1]], axis=1))
            above = points[self.levels[-1]]
            self.parents.append(np.array([np.linalg.norm(above - points[c], axis=1).argmin() for c in chosen]))
            self.levels.append(np.array(chosen))
        self.points = points
        self.leaves = points[self.levels[-1]]

    def leaf_pairs(self, radii: np.ndarray, reach: float) -> np.ndarray:
        """Which pairs of leaves may hold vectors within ``reach``. Leaves without
        vectors have a radius of minus infinity."""
        covering = [radii]
        for centres, above, parents in zip(self.levels[:0:-1], self.levels[-2::-1], self.parents[::-1]):
            spread = np.linalg.norm(self.points[centres] - self.points[above[parents]], axis=1) + covering[0]
            covering.insert(0, np.full(len(above), -np.inf))
            np.maximum.at(covering[0], parents, spread)
        pairs = np.zeros((1, 2), np.int64)
        for i, level in enumerate(self.levels):
            if i:
                below = [np.flatnonzero(self.parents[i - 1] == p) for p in range(len(self.levels[i - 1]))]
                pairs = np.concatenate([np.stack(np.meshgrid(below[a], below[b]), -1).reshape(-1, 2) for a, b in pairs] or [pairs])
            a, b = pairs.T
            gap = np.linalg.norm(self.points[level[a]] - self.points[level[b]], axis=1)
            pairs = pairs[gap <= covering[i][a] + covering[i][b] + reach]
        near = np.zeros((len(radii), len(radii)), bool)
        near[tuple(pairs.T)] = True
        return near


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def group_near_vectors(vectors: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding", most: int = 4096) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``least``.

    Returns (key, n_links, component_id, kept) for every row. Vectors that are
    null, empty, zero or hold a null or non-finite number link with nothing.
    Shorter vectors count as padded with zeros. Equal vectors are compared
    once. ``most`` bounds the sample that gives the tree its centres.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(sound, F.col("v")))
    classes = rows.where("v is not null and id is not null").groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes)
    total, width = classes.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    if not total:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    scale = lambda v: F.aggregate(v, F.lit(0.0), lambda s, x: F.greatest(s, F.abs(x)))
    padded = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    units = classes.withColumn("v", padded).withColumn("_s", scale(F.col("v"))).withColumn("v", F.transform("v", lambda x: x / F.col("_s")))
    units = units.withColumn("_s", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
    units = materialize(units.withColumn("v", F.transform("v", lambda x: x / F.col("_s"))).drop("_s"))
    sample = units.join(F.broadcast(chosen_keys(units, "id", F.lit(0), most)), "id").orderBy("id").select("v").toPandas()
    reach = float(np.sqrt(max(0.0, 2 - 2 * least)) + 1e-9)
    # leaves much smaller than a block would only send each vector to more of them
    tree = CoverTree(np.stack(sample["v"]), reach / 2, most=int(min(512, max(16, total // MEMBERS))))
    leaves = spark.sparkContext.broadcast(tree.leaves)

    def distances(batch: pa.RecordBatch) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * _matrix(batch.column("v"), width) @ leaves.value.T, 0))

    def settle(batches):
        for batch in batches:
            if batch.num_rows:
                gap = distances(batch)
                yield pa.RecordBatch.from_arrays([pa.array(gap.argmin(1)), pa.array(gap.min(1))], names=["leaf", "gap"])

    sizes = units.select("v").mapInArrow(settle, "leaf long, gap double").groupBy("leaf").agg(F.max("gap"), F.count(F.lit(1))).collect()
    radii, blocks = np.full(len(tree.leaves), -np.inf), np.ones(len(tree.leaves), np.int64)
    for leaf, radius, n in sizes:
        radii[leaf], blocks[leaf] = radius + 1e-7, -(-n // MEMBERS)
    plan = spark.sparkContext.broadcast((tree.leaf_pairs(radii, reach), radii, blocks))
    strides = -(-total // VISITORS)

    def visit(batches):
        near, radii, blocks = plan.value
        for batch in batches:
            if not batch.num_rows:
                continue
            gap = distances(batch)
            home = gap.argmin(1)
            spot = np.arange(len(home)) + np.asarray(batch.column("id")) * 7919
            to = near[home] & (gap <= radii + reach + 1e-7) & (np.arange(len(radii)) >= home[:, None])
            row, leaf = np.nonzero(to)
            many = blocks[leaf]
            at = np.repeat(row, many)
            block = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            guests = (at, np.repeat(leaf, many), block, spot[at] % strides, np.where(home[at] == np.repeat(leaf, many), INNER, OUTER))
            own = np.repeat(np.arange(len(home)), strides)
            hosts = (own, home[own], spot[own] % blocks[home[own]], np.tile(np.arange(strides), len(home)), np.full(len(own), HOST))
            at, leaf, block, stride, role = (np.concatenate(x) for x in zip(guests, hosts))
            for i in range(0, len(at), 20_000):
                part = slice(i, i + 20_000)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x[part]) for x in (leaf, block, stride, role)), *(batch.column(c).take(pa.array(at[part])) for c in ("id", "copies", "v"))],
                    names=["leaf", "block", "stride", "role", "id", "copies", "v"],
                )

    visits = units.select("id", "copies", "v").mapInArrow(visit, "leaf long, block long, stride long, role long, id long, copies long, v array<double>")

    def compare(table: pa.Table) -> pa.Table:
        role, ids, copies = (table.column(c).to_numpy() for c in ("role", "id", "copies"))
        every = _matrix(table.column("v").combine_chunks(), width)
        hosts, guests = np.flatnonzero(role == HOST), np.flatnonzero(role != HOST)
        out = [np.zeros((3, 0), np.int64)]
        for i in range(0, len(guests), MEMBERS):
            v = guests[i : i + MEMBERS]
            linked = (every[hosts] @ every[v].T >= least) & (ids[hosts][:, None] != ids[v])
            a, b = linked.any(1), linked.any(0)
            linked, h, g = linked[a][:, b], hosts[a], v[b]
            low_h, low_g = ids[h], ids[g]
            while len(h):  # smallest id of each local component
                new_g = np.minimum(low_g, np.where(linked, low_h[:, None], _NONE).min(0))
                new_h = np.minimum(low_h, np.where(linked, new_g, _NONE).min(1))
                if (new_g == low_g).all() and (new_h == low_h).all():
                    break
                low_g, low_h = new_g, new_h
            # two vectors of one leaf meet twice, once with either as host; only hosts count that
            out += [np.stack([ids[h], linked @ copies[g], low_h]), np.stack([ids[g], (copies[h] @ linked) * (role[g] == OUTER), low_g])]
        return pa.table(dict(zip(("id", "links", "low"), np.concatenate(out, 1).astype(np.int64))))

    found = visits.groupBy("leaf", "block", "stride").applyInArrow(compare, "id long, links long, low long")
    found = materialize(found)
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    members = classes.join(links, "id", "left").join(groups, "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "id")
    return rows.join(members, "v", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
