"""The mart rebuilt over several runs equals applying them one by one."""

from collections import Counter
from datetime import date, datetime, time

from parley.plans.backfill import backfill_price_mart
from parley.settings import default_run
from parley.sources.tables import load
from tests import brute_force
from tests.compare import diff, spark_rows
from parley.plans.pricing import dialogs_by_run

DAYS = [date(2026, 1, 9), date(2026, 1, 10), date(2026, 1, 11)]


def one_by_one(spark, d, days):
    names, replies = brute_force.lookup(d), brute_force.final_replies(d, by_run=True)
    selected = {(r.run_date, r.dialog_id) for r in dialogs_by_run(load(spark, d, "dialogs"), default_run(), days).collect()}
    mart = [tuple(r) for r in load(spark, d, "price_mart").collect()]
    columns = load(spark, d, "price_mart").columns
    for day in days:
        for (run_date, dialog_id), reply in replies.items():
            if run_date != day or (day, dialog_id) not in selected:
                continue
            status, _, items = brute_force.classify(reply["reply"])
            if status in ("ok", "no_data", "empty_array"):
                mart = [r for r in mart if r[0] != dialog_id]
                found = [brute_force.conform(dialog_id, i, e, names) for i, e in enumerate(items or [])] if status == "ok" else []
                mart += [tuple(datetime.combine(day, time(3)) if c == "loaded_at" else r[c] for c in columns) for r in found if r["accepted"]]
    return Counter(mart)


def test_backfill_of_a_table_and_a_path(spark, sf001, tmp_path):
    for scale, days in (("sf0.01", DAYS), ("odd", DAYS), ("odd", DAYS[:2])):
        d = sf001.replace("sf0.01", scale)
        target, name = str(tmp_path / f"{scale}-{len(days)}"), f"backfilled_{scale.replace('.', '_')}_{len(days)}"
        mart = load(spark, d, "price_mart")
        mart.write.parquet(target) if len(days) == 2 else mart.write.option("path", target).saveAsTable(name)
        where = target if len(days) == 2 else name
        want = one_by_one(spark, d, days)
        for _ in range(2):
            got = spark_rows(backfill_price_mart(spark, d, where, default_run(), days[0], days[-1]))
            assert got == want, diff(got, want)
