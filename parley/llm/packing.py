"""Packing tokenised documents into sequences of a fixed length.

``tokenize_pieces`` turns documents into pieces no longer than a sequence.
``pack_pieces`` gives each piece its place. It plans with lengths only: best
fit runs on the driver over the number of pieces of each length, at most as
many numbers as a sequence has tokens, whatever the number of documents. The
plan is a list of runs, "pieces 500 to 900 of length 310 go to sequences
70 to 470 at offset 1,500". Every piece then looks up its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.llm.batches import text_slices
from parley.llm.token_ids import word_encoder
from parley.runtime import materialize


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, text: str = "text") -> DataFrame:
    """One row for each piece of a document's ids, ``end_id`` closing the document.

    A document of up to ``capacity`` ids is one piece. A longer one is cut into
    pieces of ``capacity``, the remainder being the first. New columns:
    ``piece`` (from 0), ``start`` (the document's ids before the piece),
    ``length`` and ``ids`` (binary, little-endian unsigned 32-bit). A null or
    empty text gives one piece with ``end_id`` alone. The text column is left
    out; others stay, but for those the new ones replace.
    """
    new = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids": T.BinaryType()}
    taken = {name.lower() for name in (*new, text)}
    kept = [f.name for f in docs.schema if f.name.lower() not in taken]
    schema = T.StructType([*(docs.schema[k] for k in kept), *(T.StructField(k, t) for k, t in new.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for rows, data, bounds in text_slices(batches, text, 8 << 20):
            ids, ends = encoder.encode(data, bounds)
            ids = np.insert(ids, ends[1:], np.uint32(end_id)).astype("<u4")
            ends = ends + np.arange(len(ends))
            sizes = np.diff(ends)
            counts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = sizes - (counts - 1) * capacity
            start = np.where(piece > 0, first[doc] + (piece - 1) * capacity, 0)
            cuts = np.append(ends[doc] + start, ends[-1])
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(doc), [None, pa.py_buffer(cuts * 4), pa.py_buffer(ids)]
            ).cast(pa.binary())
            columns = [rows.column(k).take(pa.array(doc)) for k in kept]
            columns += [pa.array(piece.astype(np.int32)), pa.array(start), pa.array(np.diff(cuts)), packed]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def plan_best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, longest first, each
    in the fullest sequence that still has room for it.

    Returns runs, one row each: length, first rank, first sequence, pieces in
    each sequence, offset of the first piece. The run's pieces fill its
    sequences one after the other. Sequences filled alike are kept as one
    group, so the work and the plan depend on ``capacity``, not on the counts.
    """
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, how many)
    runs, opened = [], 0
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        left = counts[length]
        while left:
            fits = [room for room in groups if room >= length]
            if fits:
                room = min(fits)
                first, size = groups[room].pop()
            else:
                room, first, size = capacity, opened, -(-left // (capacity // length))
                opened += size
            rank, used = counts[length] - left, capacity - room
            each = min(room // length, left)
            full = min(size, left // each)
            runs.append((length, rank, first, each, used))
            groups[room - each * length].append((first, full))
            left -= full * each
            if full < size:
                groups[room].append((first + full, size - full))
            for emptied in [room for room in groups if not groups[room]]:
                del groups[emptied]
    return np.array(runs, np.int64).reshape(-1, 5)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task's number and each piece's number among those of its length
    in this task."""
    part, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        order = np.argsort(lengths, kind="stable")
        values, firsts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        if len(values) and values[-1] >= len(seen):
            seen = np.append(seen, np.zeros(values[-1] + 1 - len(seen), np.int64))
        number = np.empty(len(lengths), np.int64)
        number[order] = np.arange(len(lengths)) + np.repeat(seen[values] - firsts, counts)
        seen[values] += counts
        extra = [pa.array(np.full(len(lengths), part, np.int32)), pa.array(number)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=[*batch.schema.names, "_task", "_number"])


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; other columns
    stay, but for those the new ones replace. Each sequence is filled from 0
    without gaps. The pieces are kept as a table, numbered by the task that
    wrote them: a length that a third of all pieces share is numbered by all
    tasks, and a repeated task changes no place. No piece gives no rows.
    """
    taken = {"sequence_id", "offset", "_task", "_number"}
    pieces = pieces.select(*[c for c in pieces.columns if c.lower() not in taken])
    schema = T.StructType([*pieces.schema, T.StructField("_task", T.IntegerType()), T.StructField("_number", T.LongType())])
    numbered = materialize(pieces.mapInArrow(_numbered, schema))
    sizes = numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_task", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_size")).collect()}  # at most one for each length
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens, not {min(counts)} to {max(counts)}")
    runs = plan_best_fit(counts, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]

    step = max(counts.values(), default=0) + 1
    keys = runs[:, 0] * step + runs[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        _, first, sequence, each, offset = runs[np.searchsorted(keys, length * step + rank, "right") - 1].T
        places = sequence + (rank - first) // each, offset + (rank - first) % each * length
        return pa.StructArray.from_arrays([pa.array(x) for x in places], ["sequence_id", "offset"])

    ranked = numbered.join(first, ["length", "_task"]).withColumn("_place", place("length", F.col("_first") + F.col("_number")))
    return ranked.select(*pieces.columns, "_place.sequence_id", "_place.offset")
