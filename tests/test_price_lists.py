"""Price history, price list changes and stability of replies, against plain versions."""

from collections import defaultdict
from itertools import groupby

import pytest

from parley.plans import queries as Q
from parley.sources.sinks import merge_replacing_dialogs
from tests import brute_force as B


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001):
    return sf001.replace("sf0.01", request.param)


def price_points(spark, tables, mart):
    """(bank, country) -> start time -> (dialog, load, -price), the best of each time."""
    starts = {r.object_id: r.startedat for r in Q.latest_dialog_version(spark, tables).collect()}
    points = defaultdict(dict)
    for r in mart.collect():
        if start := starts.get(r.dialog_id):
            of_pair = points[r.competitor_bank, r.transfer_country]
            of_pair[start] = max(of_pair.get(start, (0,)), (r.dialog_id, r.loaded_at, -r.transfer_commission))
    return points


def test_price_history(spark, tables):
    want = []
    for pair, points in price_points(spark, tables, Q._t(spark, tables, "price_mart")).items():
        parts = [(price, [t for t, _ in group]) for price, group in groupby(sorted(points.items()), lambda p: -p[1][2])]
        ends = [times[0] for _, times in parts[1:]] + [None]
        want += [(*pair, times[0], end, price, len(times)) for (price, times), end in zip(parts, ends)]
    found = [tuple(r) for r in Q.price_history(spark, tables).collect()]
    assert sorted(found, key=str) == sorted(want, key=str) and any(r[3] for r in found)


def test_price_list_changes(spark, tables):
    mart = Q._t(spark, tables, "price_mart")
    offers = Q.pricing_mart_from_replies(spark, tables).withColumn("loaded_at", Q.ntz(Q.RUN.as_of))
    ids = Q.tr.dialog_multiplicity(Q._selected(spark, tables)).select("dialog_id")
    merged = merge_replacing_dialogs(mart, offers, ids)
    last = lambda m: {pair: points[max(points)] for pair, points in price_points(spark, tables, m).items()}
    old, new, want = last(mart), last(merged), set()
    for pair in old.keys() | new.keys():
        a, b = (-side[pair][2] if pair in side else None for side in (old, new))
        if a != b:
            change = "new" if a is None else "gone" if b is None else "raised" if b > a else "lowered"
            want.add((*pair, change, a, b, new.get(pair, old.get(pair))[0]))
    assert {tuple(r) for r in Q.price_list_changes(spark, tables).collect()} == want
    assert {r[2] for r in want} >= {"new", "raised", "lowered"}
    dialogs = Q._t(spark, tables, "dialogs")
    assert Q.price_lists.price_list_changes(merged, merge_replacing_dialogs(merged, offers, ids), dialogs).count() == 0


def test_reply_stability(spark, tables):
    names, runs = B.lookup(tables), defaultdict(dict)
    for (day, dialog_id), reply in B.final_replies(tables, by_run=True).items():
        status, _, items = B.classify(reply["reply"])
        if status in ("ok", "no_data", "empty_array"):
            found = [B.conform(dialog_id, i, e, names) for i, e in enumerate(items)] if status == "ok" else []
            runs[dialog_id][day] = {(r["competitor_bank"], r["transfer_country"], r["transfer_commission"]) for r in found if r["accepted"]}
    texts = {(r.run_date, r.dialog_id): r.full_dialog_text for r in Q.backfill_transcripts(spark, tables).collect()}
    want = set()
    for dialog_id, found in runs.items():
        days = sorted(found)
        for a, b in zip(days, days[1:]):
            same = (a, dialog_id) in texts and texts[a, dialog_id] == texts.get((b, dialog_id))
            want.add((dialog_id, a, b, same, len(found[a] & found[b]), len(found[a] - found[b]), len(found[b] - found[a])))
    rows = [tuple(r) for r in Q.reply_stability(spark, tables).collect()]
    assert set(rows) == want and len(rows) == len(want) and any(r[4] for r in rows)
