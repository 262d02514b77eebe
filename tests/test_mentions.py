"""Banks and prices in phrases, against plain versions over the given tables."""

import re
from collections import Counter
from datetime import timedelta

import pytest

from parley.plans import queries as Q
from tests import brute_force as B

HOME = Q.RUN.home_bank


def bank_of(text, names):
    """(official bank, whether the spelling is listed)."""
    key = B.key(text)
    if ("bank", key) in names:
        return names["bank", key], True
    inside = [k for kind, k in names if kind == "bank" and k and k in key]
    return (names["bank", min(inside, key=lambda k: (-len(k), k))] if inside else key), False


def spoken(d, ids):
    found = {}
    for r in B.rows(d, "SELECT DISTINCT * FROM phrases WHERE text IS NOT NULL AND speakertype IS NOT NULL"):
        if r["dialog_entityid"] in ids:
            found.setdefault(r["dialog_entityid"], {})[r["object_id"]] = r
    return {k: list(v.values()) for k, v in found.items()}


def priced(text):
    return re.search("[0-9] ?(%|процент)", B.key(text)) is not None


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001):
    return sf001.replace("sf0.01", request.param)


def test_unreported_quotes(spark, tables):
    names, run = B.lookup(tables), B.run(tables)
    finals, statuses = B.final_replies(tables), {r[0]: r[1] for r in run["dialog_outcomes"]}
    banks = [k for kind, k in names if kind == "bank" and k]
    want = Counter()
    for dialog_id, phrases in spoken(tables, statuses).items():
        status, _, items = B.classify(finals[dialog_id]["reply"]) if dialog_id in finals else ("not_called", None, None)
        raw = [B.conform(dialog_id, i, e, names)["raw"][1] for i, e in enumerate(items) if isinstance(e, dict)] if status == "ok" else []
        reported = {bank_of(text, names)[0] for text in raw if text is not None}
        for p in phrases:
            key = B.key(p["text"])
            said = {names["bank", k] for k in banks if k in key and re.search(rf"(?<![^\W_]){re.escape(k)}(?![^\W_])", key)}
            for bank in said - reported - {HOME} if priced(p["text"]) else ():
                want[dialog_id, bank, statuses[dialog_id]] += 1
    found = Q.unreported_quotes(spark, tables)
    assert dict(found.dtypes) == {"dialog_id": "bigint", "competitor_bank": "string", "status": "string", "n_phrases": "bigint"}
    assert want and sorted(tuple(r) for r in found.collect()) == sorted((*k, n) for k, n in want.items())


def test_bank_name_drift(spark, tables):
    names = B.lookup(tables)
    starts = {r.object_id: r.startedat for r in Q.latest_dialog_version(spark, tables).collect()}
    offers, unknown = Counter(), Counter()
    for (_, dialog_id), reply in B.final_replies(tables, by_run=True).items():
        status, _, items = B.classify(reply["reply"])
        for e in items if status == "ok" else []:
            text = B.conform(dialog_id, 0, e, names)["raw"][1] if isinstance(e, dict) else None
            if text is not None and text.strip() not in ("", "NONE") and starts.get(dialog_id):
                bank, known = bank_of(text, names)
                day = starts[dialog_id].date()
                offers[bank, day - timedelta(days=day.weekday())] += 1
                unknown[bank, day - timedelta(days=day.weekday())] += not known
    found = Q.bank_name_drift(spark, tables)
    assert dict(found.dtypes) == {"bank": "string", "week_start": "date", "n_offers": "bigint", "n_unknown": "bigint", "unknown_share": "double"}
    assert {tuple(r) for r in found.collect()} == {(*k, n, unknown[k], unknown[k] / n) for k, n in offers.items()}
    assert sum(unknown.values())


def test_quote_context(spark, tables):
    want = set()
    for dialog_id, phrases in spoken(tables, B.selected_ids(tables)).items():
        phrases.sort(key=lambda p: (p["startedat"] is not None, p["startedat"] or 0, p["speakertype"], p["text"]))
        lines = [f"{p['speakertype']}: {p['text']}" for p in phrases]
        parts = []
        for i in (i for i, p in enumerate(phrases) if priced(p["text"])):
            if parts and i - 3 <= parts[-1][1] + 1:
                parts[-1][1:] = i + 3, parts[-1][2] + 1
            else:
                parts.append([max(i - 3, 0), i + 3, 1])
        for first, last, n in parts:
            last = min(last, len(lines) - 1)
            want.add((dialog_id, first + 1, last + 1, n, "\n".join(lines[first : last + 1])))
    found = Q.quote_context(spark, tables)
    assert dict(found.dtypes) == {
        "dialog_id": "bigint", "first_phrase": "int", "last_phrase": "int", "n_quotes": "int", "context_text": "string"}
    rows = [tuple(r) for r in found.collect()]
    assert want and set(rows) == want and len(rows) == len(want)


def test_offer_evidence(spark, tables):
    names = B.lookup(tables)
    offers = [r for r in Q.conform_records(spark, tables).collect() if r.accepted]
    said, want = spoken(tables, {r.dialog_id for r in offers}), set()
    for o in offers:
        keys = {B.key(o.competitor_bank)} | {k for (kind, k), bank in names.items() if kind == "bank" and bank == o.competitor_bank}
        proof = []
        for p in said.get(o.dialog_id, []):
            key = B.key(p["text"])
            figures = B.FIGURE.findall(key)
            values = {B.commission(f) for f in figures} | {B.commission(f"{a} {b}") for a, b in zip(figures, figures[1:])}
            named = any(re.search(rf"(?<![^\W_]){re.escape(k)}(?![^\W_])", key) for k in keys if k)
            if named and o.transfer_commission in values:
                proof.append((p["startedat"] is None, p["startedat"], p["object_id"], p["text"]))
        first = min(proof, default=(None,) * 4)
        want.add((o.dialog_id, o.pos, o.competitor_bank, o.transfer_commission, len(proof), first[2], first[3]))
    rows = [tuple(r) for r in Q.offer_evidence(spark, tables).collect()]
    assert set(rows) == want and len(rows) == len(want) and any(r[4] for r in rows)
