"""Exact repeated passages across all texts, by sorting sampled suffixes.

A string of ``width`` bytes that starts twice makes two suffixes with a common
prefix of that length. Sorting every suffix would take many times the input.
As in induced sorting, a sample of suffixes is sorted and settles the rest:

* Sample. Inside each string one suffix is the anchor: the one whose first
  ``width / 2`` bytes hash lowest. Equal strings have it at the same place, and
  neighbouring strings mostly share it. Such a run of strings is one tuple.
* Sort. Tuples are brought together by the name of the anchor's bytes, through
  Spark's shuffle, which sorts on disk where memory ends. An anchor met once
  means that no string of its run is repeated, and most tuples go here.
* Induce. If all bytes that a run covers are met again around the same anchor,
  every string of the run is repeated. The runs left lie on the edges of
  repeats; only they are cut into shorter runs, whose strings have more bytes
  in common, and sorted again, down to single strings.

Names are counted map-side first, so a passage that very many texts share is
no burden to one task, and no text is gathered with others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.llm.batches import map_texts, text_slices
from parley.llm.hashing import SpanHasher, byte_values
from parley.runtime import broadcast_if_small, materialize

_U = np.uint64
_FIRST, _SECOND = byte_values(21), byte_values(22)


def anchored_runs(first: SpanHasher, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, end) of the runs of string starts that share an anchor."""
    part = width // 2
    order = first.windows(part)
    # hash and place in one number: the minimum is the lowest hash, leftmost if tied
    low = (order & _U(0xFFFFFFFF00000000)) | np.arange(len(order), dtype=_U)
    size, span = 1, width - part + 1
    while size < span:
        step = min(size, span - size)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        size += step
    anchor = (low & _U(0xFFFFFFFF)).astype(np.int64)
    valid = np.zeros(len(anchor) + 1, np.int8)  # strings that stay inside their text
    for a, b in zip(bounds, bounds[1:]):
        valid[a : max(a, b - width + 1)] = 1
    change = np.ones(len(valid), bool)
    change[1:-1] = anchor[1:] != anchor[:-1]
    change[1:] |= valid[1:] != valid[:-1]
    change[bounds[bounds < len(change)]] = True
    cuts = np.flatnonzero(change)
    starts, ends = cuts[:-1], cuts[1:]
    kept = valid[starts] > 0
    return anchor[starts[kept]], starts[kept], ends[kept]


def _tuples(rows, bounds, of, first, second, start, count, before, step, width) -> pa.RecordBatch:
    """Runs by their text, first string, number of strings and distance to the
    anchor, with two names: ``core`` of bytes that all strings with such an
    anchor share, and ``whole`` of all the bytes that the run covers."""
    anchor = start + before
    if step:  # strings whose distances to the anchor differ by less than ``step``
        near = before // step * step
        core = first.spans(anchor - near, anchor - near - step + 1 + width) + near.astype(_U)
    else:
        core = first.spans(anchor, anchor + width // 2)
    whole = second.spans(start, start + count - 1 + width) + before.astype(_U)
    columns = (start - bounds[of], count, before)
    return pa.RecordBatch.from_arrays(
        [rows.column("id").take(pa.array(of)), *(pa.array(c.astype(np.int32)) for c in columns), *(pa.array(n.view(np.int64)) for n in (core, whole))],
        names=["id", "start", "count", "before", "core", "whole"],
    )


_TUPLE = "id long, start int, count int, before int, core long, whole long"


def _runs(docs: DataFrame, width: int) -> DataFrame:
    """Every text's runs."""

    def run(batches):
        for rows, data, bounds in text_slices(batches, "text"):
            first = SpanHasher(data, _FIRST)
            anchor, start, end = anchored_runs(first, bounds, width)
            of = np.searchsorted(bounds, start, "right") - 1
            yield _tuples(rows, bounds, of, first, SpanHasher(data, _SECOND), start, end - start, anchor - start, 0, width)

    return docs.mapInArrow(run, _TUPLE)


def _cut(docs: DataFrame, width: int, step: int) -> DataFrame:
    """Each text's ``open`` runs, cut where the distance to the anchor passes a
    multiple of ``step``."""

    def run(batches):
        for rows, data, bounds in text_slices(batches, "text"):
            runs = rows.column("open")
            of = np.repeat(np.arange(len(runs)), np.asarray(runs.value_lengths()))
            start, count, before = (runs.flatten().field(c).to_numpy().astype(np.int64) for c in ("start", "count", "before"))
            low = (before - count + 1) // step
            parts = before // step - low + 1
            at = np.repeat(np.arange(len(of)), parts)
            cell = (low[at] + np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * step
            far = np.minimum(before[at], cell + step - 1)
            near = np.maximum((before - count + 1)[at], cell)
            of = of[at]
            begin = (start + before)[at] - far + bounds[of]
            yield _tuples(rows, bounds, of, SpanHasher(data, _FIRST), SpanHasher(data, _SECOND), begin, far - near + 1, far, step, width)

    return docs.mapInArrow(run, _TUPLE)


def find_repeats(docs: DataFrame, width: int) -> DataFrame:
    """(id, spans) of the texts in ``docs`` (id, text) that hold repeated
    strings: ``spans`` is an array of (start, end) byte offsets, unmerged."""
    spans, runs, place = [], _runs(docs, width), F.struct("id", "start", "count", "before")
    for step in (8, 1, 0):
        counts = runs.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
        runs = materialize(runs.join(broadcast_if_small(materialize(counts)), "core", "left_semi"))
        again = runs.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")).where("n > 1").drop("n")
        again = materialize(again)
        known = again.select("core", "whole")
        end = (F.col("start") + F.col("count") - 1 + width).alias("end")
        spans.append(runs.join(known, ["core", "whole"], "left_semi").select("id", F.struct("start", end).alias("span")))
        if not step:
            break
        edges = materialize(runs.join(known, ["core", "whole"], "left_anti").select("core", "id", "start", "count", "before"))
        # a string on an edge may equal one inside a repeated run, of which one copy stands for all
        inside = again.join(broadcast_if_small(edges.select("core").distinct()), "core", "left_semi").select("one.*")
        edges = edges.drop("core").unionByName(inside).groupBy("id").agg(F.collect_set(F.struct("start", "count", "before")).alias("open"))
        edges = materialize(edges)
        runs = _cut(docs.join(broadcast_if_small(edges.select("id")), "id", "left_semi").join(edges, "id"), width, step)
    every = spans[0].unionByName(spans[1]).unionByName(spans[2])
    return every.groupBy("id").agg(F.collect_set("span").alias("spans"))


def remove_repeats(docs: DataFrame, width: int = 200, text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also
    starts anywhere else in ``docs``, the same text included.

    Strings are judged on the whole UTF-8 texts as they are, none is kept as
    an original. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_bytes``, the rest joined. A null text counts as empty.
    The text column is left out; other columns stay, but for those the new ones
    replace. Repeated rows repeat each other's strings.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    kept = docs.withColumn("_id", F.xxhash64(content))
    texts = kept.select(F.col("_id").alias("id"), content.alias("text"))
    found = materialize(find_repeats(texts, width)).withColumnRenamed("id", "_id").withColumnRenamed("spans", "_spans")
    kept = kept.join(found, "_id", "left")

    def make():
        def compute(rows, data, bounds):
            out, spans = [], rows.column("_spans")
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                edge = np.zeros(b - a + 1, np.int32)
                if spans[i].is_valid:
                    flat = spans[i].values
                    np.add.at(edge, flat.field("start").to_numpy(), 1)
                    np.add.at(edge, flat.field("end").to_numpy(), -1)
                gone = np.cumsum(edge)[:-1] > 0
                removed = int(gone.sum())
                n = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((int(b - a), removed, n, (data[a:b][~gone] if removed else data[a:b]).tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            return [pa.array(x, k) for x, k in zip(zip(*out), kinds)]

        return compute

    new = {"n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType(), "kept_bytes": T.BinaryType()}
    return map_texts(kept, text, new, make, drop=(text, "_id", "_spans"))
