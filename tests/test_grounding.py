"""The grounding check against a direct reading of its rule."""

import os
from collections import Counter

import duckdb

from parley.plans import queries as Q
from tests import brute_force
from tests.compare import _norm, spark_rows


def _key(s: str) -> str:
    """Lower-cased, each run of white space made one space, not trimmed."""
    out, prev = [], False
    for ch in s:
        if ch.isspace():
            if not prev:
                out.append(" ")
            prev = True
        else:
            out.append(ch)
            prev = False
    return "".join(out).lower()


def test_grounding_agrees_with_direct_rule(spark, sf001):
    accepted = [r for r in brute_force.run(sf001)["conform_records"] if r[2]]
    con = duckdb.connect()
    spell = {}
    for kind, alias, canonical in con.execute(
        f"SELECT kind, alias, canonical FROM read_parquet('{os.path.join(sf001, 'aliases.parquet')}')"
    ).fetchall():
        spell.setdefault((kind, canonical), set()).add(brute_force.key(alias))
    transcripts = {r[0]: r[1] for r in spark_rows(Q.assemble_transcripts(spark, sf001)).elements()}

    want = Counter()
    for r in accepted:
        dialog_id, pos, country, bank = r[0], r[1], r[4], r[6]
        t = _key(transcripts.get(dialog_id, ""))
        b = any(k in t for k in spell.get(("bank", bank), ()))
        c = any(k in t for k in spell.get(("country", country), ()))
        want[tuple(_norm(v) for v in (dialog_id, pos, bank, b, c))] += 1
    assert spark_rows(Q.grounding_check(spark, sf001)) == want
