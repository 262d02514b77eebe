"""Nearest dictionary entries, against a comparison with every entry."""

import random

import pytest

from parley.operators.suggestions import suggest_aliases
from parley.plans import queries as Q


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(names, entries):
    want = set()
    for kind, name, n in names:
        best = min(((edits(name, key), key, final) for k, key, final, _, cycle in entries if k == kind and not cycle), default=(None,) * 3)
        want.add((kind, name, n, best[2], best[1], best[0]))
    return want


@pytest.mark.parametrize("block", [50_000, 7])
def test_suggestions_equal_a_full_comparison(spark, block):
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("абв 😀é") for _ in range(pick.randrange(1, 9)))
    entries = [("bank", k, k.upper(), 0, pick.random() < 0.2) for k in {word() for _ in range(60)}]
    entries += [("country", "ß", "ß", 0, True)]
    names = [("bank", k, len(k)) for k in {word() for _ in range(80)}] + [("country", "x", 1), ("currency", "", 2)]
    found = suggest_aliases(
        spark.createDataFrame(names, "kind string, name_key string, n_records long"),
        spark.createDataFrame(entries, "kind string, alias_key string, final_name string, hops int, in_cycle boolean"), block)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == nearest(names, entries) and len(rows) == len(names)


def test_query_on_logged_replies(spark, sf001):
    found = Q.suggest_aliases(spark, sf001)
    assert dict(found.dtypes) == {"kind": "string", "name_key": "string", "n_records": "bigint", "suggestion": "string",
                                  "matched_key": "string", "distance": "int"}
    names = [tuple(r) for r in Q.unknown_names(spark, sf001).collect()]
    entries = [tuple(r) for r in Q.resolve_alias_chains(spark, sf001).collect()]
    assert names and {tuple(r) for r in found.collect()} == nearest(names, entries)
