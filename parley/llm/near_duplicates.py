"""Near-duplicate texts by an inverted join of MinHash signature coordinates.

A text is the set of its shingles of three words (or as many as asked for). Its signature has 48
coordinates, each joining six minimum hashes, so that two sets of similarity
s agree in a coordinate with probability s^6. Texts are posted under their
coordinate-value pairs and pairs of texts that meet often enough are compared
on their full sets. Three things keep this linear on copied text:

* texts with equal sets are one class and compared once;
* each text leaves out its most common pairs, by their counts over all texts.
  All texts rank pairs alike, so two of them can lose no more common ones than
  one text leaves out, which the threshold allows for;
* within a posting list texts first meet only one hub, and components grow
  from the links found;
* texts of lists that still hold several components are compared by what sets
  them apart from the centre of a large component. Edited copies share nearly
  all their shingles, but hardly any of these differences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.batches import text_slices
from parley.llm.components import connected_components
from parley.llm.hashing import SpanHasher, byte_values, mix
from parley.runtime import broadcast_if_small, materialize

COORDINATES, HASHES = 48, 128
OMITTED = 3  # common pairs that a text leaves out at most
COMMON = 100  # a pair is common if more texts have it
MATCHES = 2  # posted coordinates that a similar pair shares at least
_U = np.uint64
_VALUES = byte_values(11)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=_U)) | _U(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int = 3) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; with fewer than ``width``
    words the whole sequence is one shingle, without words there is none."""
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    words = SpanHasher(data, _VALUES).spans(starts, ends)
    joined = words.copy()
    for k in range(1, width):
        joined[: len(words) - k] = mix(joined[: len(words) - k]) + words[k:]
    out, of = [], np.searchsorted(starts, bounds)
    for a, b in zip(of, of[1:]):
        if 0 < b - a < width:
            whole = words[a]
            for word in words[a + 1 : b]:
                whole = mix(np.array([whole]))[0] + word
            out.append(np.array([whole]))
        else:
            out.append(np.unique(joined[a : b - width + 1]) if b > a else words[:0])
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Coordinate-value pairs of nonempty sets, as one hash each."""
    every, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    low = np.stack([np.minimum.reduceat(every * f, starts) for f in _FACTORS], 1)
    at = 2 * np.arange(COORDINATES)
    value = low[:, at]
    for step in (1, 22, 43, 64, 97):
        value = mix(value) + low[:, (at + step) % HASHES]
    return mix(value + at.astype(_U))


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    """(id, n, set, postings) of each text."""

    def run(batches):
        for rows, data, bounds in text_slices(batches, "text"):
            sets = shingle_sets(data, bounds, width)
            full = [s for s in sets if len(s)]
            lists = iter(signatures(full).view(np.int64) if full else ())
            digests = [mix(np.array([s.sum(), np.bitwise_xor.reduce(mix(s)) if len(s) else 0], _U)).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                pa.array([next(lists) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ], names=["id", "n", "set", "postings"])

    return docs.mapInArrow(run, "id long, n long, set binary, postings array<long>")


def post(texts: DataFrame) -> DataFrame:
    """The posting lists (pair, id, n, central) of ``texts`` (id, n, postings).

    Pairs of one text only are left out, and of each text's common pairs the
    ``OMITTED`` most common. ``central`` says how many texts its others meet.
    """
    posted = texts.select("id", "n", F.explode("postings").alias("pair"))
    met = materialize(posted.groupBy("pair").agg(F.count(F.lit(1)).alias("many")).where("many > 1"))
    each = posted.join(broadcast_if_small(met), "pair").groupBy("id", "n").agg(F.collect_list(F.struct("many", "pair")).alias("pairs"))
    ranked = F.sort_array("pairs", asc=False)
    each = each.select("id", "n", F.filter(ranked, lambda p, place: (place >= OMITTED) | (p["many"] <= COMMON)).alias("pairs"))
    central = F.aggregate("pairs", F.lit(0).cast("long"), lambda total, p: total + p["many"])
    return each.select("id", "n", central.alias("central"), F.explode("pairs.pair").alias("pair"))


def _both_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) with both texts. Texts travel to each other, not
    sets, which are larger and do not compress."""
    second = broadcast_if_small(pairs.select(F.col("b").alias("id")).distinct())
    texts = docs.join(second, "id", "left_semi").select(F.col("id").alias("b"), F.col("text").alias("of_b"))
    firsts = docs.select(F.col("id").alias("a"), F.col("text").alias("of_a"))
    return firsts.join(broadcast_if_small(pairs), "a").join(texts, "b").select("a", "b", "of_a", "of_b")


def _both_sets(batches, width: int):
    """(rows, the set of a, the set of b) for slices of rows with both texts."""
    for rows, data, bounds in text_slices(batches, "of_a"):
        left = iter(shingle_sets(data, bounds, width))
        for part, data, bounds in text_slices([rows], "of_b"):
            right = shingle_sets(data, bounds, width)
            yield part, [next(left) for _ in right], right


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _confirm(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose full sets are similar enough."""

    def run(batches):
        for rows, left, right in _both_sets(batches, width):
            yield rows.select(["a", "b"]).filter(pa.array([_similar(x, y, percent) for x, y in zip(left, right)]))

    return _both_texts(pairs, docs).mapInArrow(run, "a long, b long")


def differences(x: np.ndarray, centre: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """What sets ``x`` apart from ``centre``, and how many of these shingles
    it is found by and searches with, the rarest first.

    Let u and v be similar, u and the centre not. Then u differs from the
    centre in more shingles than from v, so u and v must share over half of
    v's differences (a little more or less where v and the centre differ in
    size). The rarer half of v's differences therefore meets u's. No text needs
    more of them than it can have apart from a similar one, and one more.
    """
    apart = np.setxor1d(x, centre, assume_unique=True)
    most = (100 - percent) * len(x) // percent + 1
    shared = ((100 + percent) * len(apart) - (100 - percent) * (len(x) - len(centre))) // (2 * (100 + percent))
    return apart, min(most, len(apart) - shared), 0 if _similar(x, centre, percent) else most


def _links_by_differences(posted: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between components that still meet in a posting list.

    ``posted`` has (pair, id, component, central). Every text of such a list is
    compared with the centre of the list's main component; texts that share a
    difference from it are compared with each other.
    """
    lists = posted.groupBy("pair").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.struct("central", "component")).alias("hub"))
    lists = lists.where("low < high").select("pair", F.col("hub.component").alias("main"))
    mixed = materialize(posted.join(lists, "pair"))
    # similar texts share several lists, all of them mixed
    often = mixed.groupBy("id").agg(F.count(F.lit(1)).alias("lists")).where(F.col("lists") >= MATCHES)
    centres = posted.groupBy(F.col("component").alias("main")).agg(F.max(F.struct("central", "id")).alias("centre"))
    members = mixed.join(often, "id", "left_semi").join(centres, "main").select("id", "component", F.col("centre.id").alias("centre")).distinct()
    members = materialize(members)
    several = members.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = materialize(members.join(several, "centre", "left_semi").where("id != centre"))

    def run(batches):
        for rows, left, right in _both_sets(batches, width):
            apart, found_by, searching = zip(*[differences(x, y, percent) for x, y in zip(left, right)])
            yield pa.RecordBatch.from_arrays([
                rows.column("a"), rows.column("b"), pa.array(map(len, left), pa.int64()), pa.array(found_by, pa.int64()),
                pa.array(searching, pa.int64()), pa.array([d.view(np.int64) for d in apart], pa.list_(pa.int64())),
            ], names=["id", "centre", "n", "found_by", "searching", "shingles"])

    pairs = members.select(F.col("id").alias("a"), F.col("centre").alias("b"))
    schema = "id long, centre long, n long, found_by long, searching long, shingles array<long>"
    apart = materialize(_both_texts(pairs, docs).mapInArrow(run, schema))
    each = apart.withColumn("apart", F.size("shingles")).withColumn("shingle", F.explode("shingles")).drop("shingles")
    each = each.join(each.groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("many")), ["centre", "shingle"])
    each = each.withColumn("place", F.row_number().over(Window.partitionBy("id", "centre").orderBy("many", "shingle")))
    each = each.where((F.col("many") > 1) & (F.col("place") <= F.greatest("found_by", "searching")))
    each = materialize(each.join(members, ["id", "centre"]))
    a, b = each.where("place <= searching").alias("a"), each.where("place <= found_by").alias("b")
    # from their first common difference on, both must have as many as similar texts share
    left = F.least(F.col("a.apart") - F.col("a.place"), F.col("b.apart") - F.col("b.place")) + 1
    needed = (100 + percent) * (F.col("a.apart") + F.col("b.apart")) - (100 - percent) * (F.col("a.n") + F.col("b.n"))
    same = (F.col("a.centre") == F.col("b.centre")) & (F.col("a.shingle") == F.col("b.shingle"))
    may = (F.col("a.component") != F.col("b.component")) & _sizes_allow(percent) & (2 * (100 + percent) * left >= needed)
    met = a.join(b, same & may).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
    near = apart.where("searching = 0").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    return near.unionByName(_confirm(materialize(met.distinct()), docs, width, percent))


def _sizes_allow(percent: int):
    return 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")


def group_near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """Group texts whose shingles of ``words`` words agree to at least ``percent``.

    Returns (key, n_shingles, component_id, kept) for every row: the size of
    the text's set, the smallest key reachable by links, and whether that is
    its own. Words part at white space, A-Z count as a-z. Texts without words
    link with nothing. ``percent`` must be at least 80, below which the
    signature would miss pairs. Keys are integers; a row with a null key gets its
    group's id, or null where no other row of the group has one.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = materialize(_sketch(docs, words))
    classes = sketches.where("n > 0").groupBy("set").agg(F.min(F.struct(F.isnull("id"), "id", "n", "postings")).alias("r"))
    # the text that others were copied from shares most with them, and makes the best hub
    posted = materialize(post(classes.select("r.*").where("id is not null")))
    hubs = posted.groupBy("pair").agg(F.max(F.struct("central", "id", "n")).alias("hub")).select("pair", "hub.*")
    found = posted.alias("a").join(hubs.alias("b"), "pair").where(F.col("a.id") != F.col("b.id")).where(_sizes_allow(percent))
    found = found.groupBy(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).agg(F.count(F.lit(1)).alias("matches"))
    found = materialize(found.where(F.col("matches") >= MATCHES).select("a", "b"))
    links = materialize(_confirm(found, docs, words, percent))
    posted = posted.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    links = materialize(links.unionByName(_links_by_differences(materialize(posted), docs, words, percent)))
    members = classes.select("set", F.col("r.id").alias("first"))
    members = members.join(connected_components(links).withColumnRenamed("id", "first"), "first", "left")
    members = members.select("set", F.coalesce("component", "first").alias("component"))
    rows = sketches.drop("postings").join(members, "set", "left")
    component = F.coalesce("component", "id")
    return rows.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
