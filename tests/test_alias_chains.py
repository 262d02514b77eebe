"""Alias chains resolved to a fixed point, against a direct walk."""

from collections import Counter

from parley.plans import queries as Q
from tests import brute_force
from tests.compare import spark_rows


def _walk(names):
    out = []
    for (kind, start) in names:
        cur, name, hops, seen = start, None, 0, [start]
        while True:
            canon = names.get((kind, cur))
            if canon is None:
                out.append((kind, start, name, hops, False))
                break
            nk = brute_force.key(canon)
            if nk == cur:
                out.append((kind, start, name if hops else canon, hops, False))
                break
            if nk in seen:
                out.append((kind, start, None, None, True))
                break
            cur, name, hops = nk, canon, hops + 1
            seen.append(nk)
    return out


def test_chains_match_direct_walk(spark, sf001):
    for scale in ("sf0.01", "odd"):
        d = sf001.replace("sf0.01", scale)
        want = Counter(_walk(brute_force.lookup(d)))
        assert spark_rows(Q.resolve_alias_chains(spark, d)) == want


def test_cycle_is_reported(spark):
    aliases = spark.createDataFrame(
        [(1, "bank", "А", "Б", "2025-01-01 00:00:00"), (2, "bank", "Б", "А", "2025-01-01 00:00:00"),
         (3, "bank", "В", "Г", "2025-01-01 00:00:00"), (4, "bank", "Г", "Д", "2025-01-01 00:00:00"),
         (5, "bank", "Д", "Д", "2025-01-01 00:00:00")],
        "alias_id long, kind string, alias string, canonical string, updated_at string",
    ).selectExpr("alias_id", "kind", "alias", "canonical", "cast(updated_at as timestamp_ntz) as updated_at")
    from parley.operators.aliases import resolve_alias_chains
    got = {r["alias_key"]: (r["final_name"], r["hops"], r["in_cycle"]) for r in resolve_alias_chains(aliases).collect()}
    assert got["а"] == (None, None, True) and got["б"] == (None, None, True)
    assert got["в"] == ("Д", 2, False) and got["г"] == ("Д", 1, False) and got["д"] == ("Д", 0, False)


def test_long_chain_is_not_a_cycle(spark):
    from parley.operators.aliases import resolve_alias_chains
    rows = [(i, "bank", f"n{i}", f"n{i + 1}", "2025-01-01 00:00:00") for i in range(80)]
    aliases = spark.createDataFrame(rows, "alias_id long, kind string, alias string, canonical string, updated_at string")
    aliases = aliases.withColumn("updated_at", aliases.updated_at.cast("timestamp_ntz"))
    got = {r["alias_key"]: (r["final_name"], r["hops"], r["in_cycle"]) for r in resolve_alias_chains(aliases).collect()}
    assert got == {f"n{i}": ("n80", 80 - i, False) for i in range(80)}


def test_last_replacement_names_the_result(spark):
    rows = [(1, "bank", "a", "B one", "2025-01-01 00:00:00"), (2, "bank", "b one", "b  ONE", "2025-01-01 00:00:00")]
    aliases = spark.createDataFrame(rows, "alias_id long, kind string, alias string, canonical string, updated_at string")
    aliases = aliases.withColumn("updated_at", aliases.updated_at.cast("timestamp_ntz"))
    from parley.operators.aliases import resolve_alias_chains
    got = {r["alias_key"]: (r["final_name"], r["hops"]) for r in resolve_alias_chains(aliases).collect()}
    assert got == {"a": ("B one", 1), "b one": ("b  ONE", 0)}
