"""Official names proposed for spellings the dictionary does not know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nearest(name: Column, shelves: Column) -> Column:
    """The entry with the smallest edit distance to ``name`` as a struct of
    distance, key and final name; the first key in code-point order among equals.

    ``shelves`` holds the entries by length. Two texts differ by at least the
    difference of their lengths, so shelves are tried from the name's own length
    outwards and those that cannot hold a nearer entry are skipped. Distances are
    computed only as far as the best one so far.
    """
    away = lambda shelf: F.abs(shelf["size"] - F.char_length(name))
    by_length = F.array_sort(shelves, lambda a, b: (away(a) - away(b)).cast("int"))

    def try_entry(best: Column, entry: Column) -> Column:
        most = F.coalesce(best["distance"], F.greatest(F.char_length(name), F.char_length(entry["alias_key"])))
        distance = F.call_function("levenshtein", name, entry["alias_key"], most)
        found = F.struct(distance.alias("distance"), entry["alias_key"].alias("key"), entry["final_name"].alias("name"))
        nearer = best["distance"].isNull() | (distance < best["distance"]) | (entry["alias_key"] < best["key"])
        return F.when((distance >= 0) & nearer, found).otherwise(best)

    def try_shelf(best: Column, shelf: Column) -> Column:
        useful = best["distance"].isNull() | (away(shelf) <= best["distance"])
        return F.when(useful, F.aggregate(shelf["entries"], best, try_entry)).otherwise(best)

    nothing = F.lit(None).cast("struct<distance: int, key: string, name: string>")
    return F.aggregate(by_length, nothing, try_shelf)


def suggest_aliases(unknown: DataFrame, resolved: DataFrame, block: int = 50_000) -> DataFrame:
    """For each row of ``unknown_names`` the dictionary entry it most resembles.

    ``resolved`` is the result of ``resolve_alias_chains``; entries in a cycle
    have no official name and are left out. Adds ``suggestion``, ``matched_key``
    and ``distance`` (characters to insert, delete or replace), null where the
    kind has no entry. The dictionary is taken in blocks of about ``block``
    entries, one in practice, and each name keeps its nearest over all blocks.
    """
    entries = resolved.where(~F.col("in_cycle")).select("kind", "alias_key", "final_name")
    blocks = entries.count() // block + 1
    entries = entries.withColumn("block", F.pmod(F.xxhash64("alias_key"), F.lit(blocks)).cast("int"))
    shelves = entries.groupBy("kind", "block", F.char_length("alias_key").alias("size")).agg(
        F.collect_list(F.struct("alias_key", "final_name")).alias("entries")
    ).groupBy("kind", "block").agg(F.collect_list(F.struct("size", "entries")).alias("shelves"))
    names = unknown.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = names.join(shelves, ["kind", "block"], "left").select(
        "kind", "name_key", "n_records", _nearest(F.col("name_key"), F.col("shelves")).alias("best")
    )
    best = found.groupBy("kind", "name_key", "n_records").agg(F.min("best").alias("best"))
    return best.select(
        "kind", "name_key", "n_records", F.col("best.name").alias("suggestion"), F.col("best.key").alias("matched_key"), "best.distance"
    )
