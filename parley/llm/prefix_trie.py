"""The trie of conversations that begin alike.

Conversations that share their first turns can share the work on them: a model
reads a common beginning once. ``build_trie`` finds every beginning that occurs,
with its number of conversations and what sharing saves below it.

Turns are hashed in blocks of a few. A block's digest continues that of the
block before, so it stands for the whole conversation up to there, and equal
ones are grouped at once. Where all conversations that go on from a digest have
the same next block, its turns have the same members as the block. Only where
different blocks follow are the turns inside them compared one by one, once for
each different block, not for each conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.hot_keys import join_facts
from parley.llm.runs import RowWriter, runs
from parley.runtime import materialize

WIDTH = 16  # bytes of a digest
ROOT = bytes(WIDTH)
_BLOCKS = "conv_id long, before binary, after binary, nodes binary, sizes array<long>, depth long, size_before long, last boolean"


@dataclass
class Trie:
    """``nodes``: one row for each beginning. ``ends``: each conversation's
    ``conv_id`` and the ``node`` that is its whole text."""

    nodes: DataFrame
    ends: DataFrame


def _blocks(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted conversations into blocks of turns, with a digest of the
    conversation up to each turn."""
    out = RowWriter(_BLOCKS)
    for conv_id, parts in runs(batches, "conv_id"):
        turns = (turn for part in parts for turn in zip(part.column("digest").to_pylist(), part.column("size").to_pylist()))
        before = node = ROOT
        depth = size_before = 0
        nodes, sizes = [], []
        for digest, size in turns:
            if len(nodes) == block:  # only now is it known that the conversation goes on
                yield from out.add((conv_id, before, node, b"".join(nodes), sizes, depth, size_before, False))
                before, depth, size_before, nodes, sizes = node, depth + block, size_before + sum(sizes), [], []
            node = hashlib.blake2b(node + digest, digest_size=WIDTH).digest()
            nodes.append(node)
            sizes.append(size)
        yield from out.add((conv_id, before, node, b"".join(nodes), sizes, depth, size_before, True))
    yield from out.flush()


def _turn_nodes(groups: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """The nodes inside grouped blocks. ``sums`` are added up where several
    blocks share a turn; they may use ``above``, the text size before the turn."""
    at = lambda i: F.substring("nodes", i * WIDTH + 1, F.lit(WIDTH))
    turns = groups.select("*", F.posexplode("sizes").alias("i", "size"))
    turns = turns.withColumns({
        "node": at(F.col("i")),
        "parent": F.when(F.col("i") == 0, F.col("before")).otherwise(at(F.col("i") - 1)),
        "level": F.col("depth") + F.col("i") + 1,
        "above": F.col("size_before") + F.aggregate(F.slice("sizes", F.lit(1), F.col("i")), F.lit(0).cast("long"), lambda a, b: a + b),
        "ended": F.when(F.col("i") == F.size("sizes") - 1, F.col("ended")).otherwise(0),
    })
    keys = ["node", "parent", "level", "size", "above"]
    turns = turns.select(*keys, "conv_id", "n_blocks", *[c.cast("long").alias(name) for name, c in sums.items()])
    alone = turns.where("n_blocks = 1").drop("n_blocks")
    split = turns.where("n_blocks > 1").groupBy(*keys)
    return alone.unionByName(split.agg(F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in sums]))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are read by ``turn``, nulls first, equal numbers in a fixed order. A
    null role or text counts as empty; turns without a conv_id are left out.
    ``conversations`` (conv_id) may name more conversations, which have no turns.
    A node is a beginning of ``depth`` turns that occurs, the root having none:

    ``node``, ``parent``   digests that identify it and the node above
    ``conv_id``            its smallest member; with ``depth`` it identifies the node too
    ``parent_conv_id``     that of the node above; null for the root
    ``n_convs``            its members, the conversations that begin so
    ``n_children``         nodes below it that are one turn longer
    ``n_leaves``           nodes without children from here down
    ``saved_tokens``       from here down, the characters of each node's last text
                           times its members but one

    Without any conversation there is no node.
    """
    turn_key = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    light = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).select("conv_id", "turn", F.unhex(F.md5(turn_key)).alias("digest"), F.char_length("text").cast("long").alias("size"))
    ordered = light.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    blocks = materialize(ordered.mapInArrow(lambda batches: _blocks(batches, block), _BLOCKS))

    first = F.min(F.struct("conv_id", "before", "nodes", "sizes", "depth", "size_before")).alias("first")
    groups = materialize(
        blocks.groupBy("after").agg(first, F.count(F.lit(1)).alias("n"), F.count_if("last").alias("ended")).select("after", "first.*", "n", "ended")
    )
    siblings = materialize(groups.groupBy("before").agg(F.count(F.lit(1)).alias("n_blocks")))
    groups = materialize(join_facts(groups, siblings, "before", "n_blocks"))

    # A conversation owns the nodes of which it is the smallest member: from
    # some turn on, all of its own. What lies above that turn, it shares.
    found = _turn_nodes(groups, {"n": F.col("n"), "ended": F.col("ended")})
    owned = found.groupBy("conv_id").agg(F.min("above").alias("shared"), F.max((F.col("n") == F.col("ended")).cast("long")).alias("leaves"))
    total = F.col("size_before") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    whole = blocks.where("last").select("conv_id", total.alias("total"), (F.floor(F.col("depth") / block) + 1).alias("own_blocks"))
    owners = materialize(whole.join(owned, "conv_id", "left").select(
        "conv_id", "own_blocks", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves")
    ))

    # Text saved below a node: for each member what it shares from the node on.
    # Every member but the first of a block shares the whole block.
    members = join_facts(blocks.select("conv_id", "after"), owners, "conv_id", "own_blocks")
    below = members.groupBy("after").agg(
        F.sum("shared").alias("all_shared"), F.sum("leaves").alias("leaves"), F.min(F.struct("conv_id", "shared"))["shared"].alias("first_shared")
    )
    above, first_shared = F.col("above"), F.col("first_shared")
    saved = F.col("all_shared") - first_shared - (F.col("n") - 1) * above + F.greatest(first_shared - above, F.lit(0))
    nodes = materialize(_turn_nodes(groups.join(below, "after"), {"n_convs": F.col("n"), "n_leaves": F.col("leaves"), "saved_tokens": saved}))
    return Trie(*_with_root(nodes, blocks, owners, conversations))


def _with_root(nodes: DataFrame, blocks: DataFrame, owners: DataFrame, conversations: DataFrame | None):
    ends = blocks.where("last").select("conv_id", F.col("after").alias("node"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        silent = silent.join(owners, "conv_id", "left_anti")
        ends = ends.unionByName(silent.withColumn("node", F.lit(ROOT)))
    ends = materialize(ends)
    of_all = owners.agg(F.coalesce(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("shared"), F.lit(0)).alias("saved_tokens"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).crossJoin(of_all).where("n_convs > 0")
    root = root.withColumns({"node": F.lit(ROOT), "parent": F.lit(None).cast("binary"), "level": F.lit(0).cast("long")})
    every = nodes.drop("size", "above").unionByName(root)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    every = materialize(every.join(children, "node", "left").na.fill(0, ["n_children"]))
    parents = every.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings")
    )
    placed = join_facts(every.where("level > 0"), parents, "parent", "siblings").drop("siblings")
    placed = placed.unionByName(every.where("level = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    columns = ["node", "parent", "conv_id", F.col("level").alias("depth"), "parent_conv_id"]
    return placed.select(*columns, "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def _joined(batches: Iterator[pa.RecordBatch], key: str, chunk: int) -> Iterator[pa.RecordBatch]:
    out = RowWriter(f"{key} binary, first long, part string")
    for value, parts in runs(batches, key):
        first, texts, size = None, [], 0
        for number in (n for part in parts for n in part.column("value").to_pylist()):
            first = number if first is None else first
            texts.append(str(number))
            size += len(texts[-1]) + 1
            if size > chunk:
                yield from out.add((value, first, ",".join(texts)), size)
                first, texts, size = None, [], 0
        if texts:
            yield from out.add((value, first, ",".join(texts)), size)
    yield from out.flush()


def _digested(batches: Iterator[pa.RecordBatch], key: str, name: str) -> Iterator[pa.RecordBatch]:
    out = RowWriter(f"{key} binary, {name} string")
    for value, parts in runs(batches, key):
        digest, comma = hashlib.sha256(), ""
        for text in (t for part in parts for t in part.column("part").to_pylist()):
            digest.update((comma + text).encode())
            comma = ","
        yield from out.add((value, digest.hexdigest()))
    yield from out.flush()


def digest_numbers(rows: DataFrame, key: str, value: str, name: str, chunk: int = 1 << 20) -> DataFrame:
    """SHA-256 of each key's numbers, ascending and joined by commas.

    ``key`` is binary; ``rows`` is read twice. The numbers of one key are sorted
    and joined by many tasks; one task then reads the few long texts they make.
    """
    rows = rows.select(key, F.col(value).alias("value"))
    parts = rows.repartitionByRange(key, "value").sortWithinPartitions(key, "value")
    parts = parts.mapInArrow(lambda b: _joined(b, key, chunk), f"{key} binary, first long, part string")
    parts = parts.repartition(key).sortWithinPartitions(key, "first")
    return parts.mapInArrow(lambda b: _digested(b, key, name), f"{key} binary, {name} string")
