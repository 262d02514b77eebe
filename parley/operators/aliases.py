"""The name dictionary: official names for countries, banks and currencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.text import name_key, strip_ws
from parley.runtime import broadcast_if_small, is_small, materialize
from parley.settings import NONE_MARKER

# Record column -> dictionary kind.
NAME_KINDS = {
    "transfer_country": "country",
    "competitor_bank": "bank",
    "transfer_currency": "currency",
}


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One entry per kind and spelling key: ``kind, name_key, canonical``.

    Among entries sharing a key, the latest ``updated_at`` wins, then the
    smallest canonical in code-point order.
    """
    keyed = aliases.select("kind", name_key("alias").alias("name_key"), "canonical", "updated_at")
    w = Window.partitionBy("kind", "name_key").orderBy(F.col("updated_at").desc(), F.col("canonical").asc())
    return (
        keyed.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("kind", "name_key", "canonical")
    )


def canonicalize_names(df: DataFrame, aliases: DataFrame, columns: dict[str, str] | None = None,
                       suffix: str = "") -> DataFrame:
    """Canonicalise several name columns; ``columns`` maps column to kind.

    The spelling keys of all columns are computed in one projection, each
    column is joined with its kind's entries (broadcast when the dictionary
    is small, decided once), and one final projection picks the results.
    """
    columns = columns or NAME_KINDS
    lookup = alias_lookup(aliases)
    small = is_small(lookup)
    keyed = df.select("*", *[name_key(c).alias(f"_k{i}") for i, c in enumerate(columns)])
    for i, kind in enumerate(columns.values()):
        entries = lookup.where(F.col("kind") == kind).select(
            F.col("name_key").alias(f"_k{i}"), F.col("canonical").alias(f"_c{i}")
        )
        keyed = keyed.join(F.broadcast(entries) if small else entries, f"_k{i}", "left")
    outputs = {c + suffix: F.coalesce(F.col(f"_c{i}"), F.col(c)) for i, c in enumerate(columns)}
    kept = [F.col(c) for c in df.columns if c not in outputs]
    return keyed.select(*kept, *[v.alias(k) for k, v in outputs.items()])


def present_name(c) -> Column:
    """A name counts as given when not NULL and, trimmed, neither blank nor NONE."""
    c = F.col(c) if isinstance(c, str) else c
    t = strip_ws(c)
    return c.isNotNull() & (t != F.lit("")) & (t != F.lit(NONE_MARKER))


def unknown_names(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Spellings in records that the dictionary does not know, per kind and key,
    with the number of records carrying them."""
    lookup = alias_lookup(aliases).select("kind", "name_key")
    parts = [
        records.where(present_name(column)).select(
            F.lit(kind).alias("kind"), name_key(column).alias("name_key")
        )
        for column, kind in NAME_KINDS.items()
    ]
    names = parts[0].unionByName(parts[1]).unionByName(parts[2])
    unknown = names.join(broadcast_if_small(lookup), ["kind", "name_key"], "left_anti")
    return unknown.groupBy("kind", "name_key").agg(F.count(F.lit(1)).alias("n_records"))


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Follow alias -> canonical links to a fixed point, per kind and key.

    Each step is one join of the open chains with the one-step lookup; the
    loop ends when no chain is open. ``hops`` counts replacements that changed
    the key, and ``final_name`` is the name that the last of them gave; without
    any it is the entry's own canonical. A chain whose key recurs is a cycle: ``in_cycle`` is true and
    ``final_name`` and ``hops`` are NULL. Keys are finite and every chain
    keeps those it has seen, so each one ends, however long.
    """
    lookup = alias_lookup(aliases)
    step = lookup.select(
        "kind",
        F.col("name_key").alias("cur"),
        F.col("canonical").alias("next_name"),
        name_key("canonical").alias("next_key"),
    )
    step = broadcast_if_small(step)
    state = lookup.select(
        "kind",
        F.col("name_key").alias("alias_key"),
        F.col("name_key").alias("cur"),
        F.lit(None).cast("string").alias("cur_name"),
        F.lit(0).alias("hops"),
        F.array(F.col("name_key")).alias("seen"),
        F.lit(False).alias("done"),
        F.lit(False).alias("in_cycle"),
        F.lit(None).cast("string").alias("final_name"),
    )
    steps = 0
    while True:
        moved = state.join(step, ["kind", "cur"], "left")
        open_ = ~F.col("done")
        no_entry = F.col("next_name").isNull()
        same_key = F.col("next_key") == F.col("cur")
        cycle = F.array_contains("seen", F.col("next_key"))
        finish_plain = open_ & (no_entry | same_key)
        finish_cycle = open_ & ~no_entry & ~same_key & cycle
        advance = open_ & ~no_entry & ~same_key & ~cycle
        state = moved.select(
            "kind",
            "alias_key",
            F.when(advance, F.col("next_key")).otherwise(F.col("cur")).alias("cur"),
            F.when(advance, F.col("next_name")).otherwise(F.col("cur_name")).alias("cur_name"),
            F.when(advance, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
            F.when(advance, F.array_append("seen", F.col("next_key"))).otherwise(F.col("seen")).alias("seen"),
            (F.col("done") | finish_plain | finish_cycle).alias("done"),
            (F.col("in_cycle") | finish_cycle).alias("in_cycle"),
            F.when(finish_plain & no_entry, F.col("cur_name"))
            .when(finish_plain, F.coalesce("cur_name", "next_name"))
            .otherwise(F.col("final_name"))
            .alias("final_name"),
        )
        steps += 1
        if steps % 4:  # several steps are planned as one job
            continue
        state = materialize(state)
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
    return state.select(
        "kind",
        "alias_key",
        F.when(F.col("done") & ~F.col("in_cycle"), F.col("final_name")).alias("final_name"),
        F.when(F.col("done") & ~F.col("in_cycle"), F.col("hops")).cast("int").alias("hops"),
        "in_cycle",
    )
