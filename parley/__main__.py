"""Run the pricing job from the command line or ``spark-submit``.

    spark-submit parley/__main__.py --tables /data/cc --as-of "2026-01-11 15:30" \\
        --run-date 2026-01-11 --mart /warehouse/price_mart \\
        --outcomes /warehouse/pricing_outcomes --rejects /warehouse/pricing_rejects \\
        [--client mypackage.models:client_factory] [--parallelism 64] [--call-log /warehouse/calls]

Without ``--client`` the logged replies of ``--run-date`` stand in for the
model. With it, the same ``--call-log`` given again goes on after a stop. The
mart is appended only when the run found offers; outcomes and rejects are
written for every run, partitioned by run date, and a repeated run adds only
those not stored yet. ``--tables`` also takes the name of a catalog database.
"""

from __future__ import annotations

import argparse
import importlib
import logging
from datetime import date, datetime

from pyspark.sql import SparkSession

from parley.plans import pricing
from parley.settings import HOME_BANK, HOME_COUNTRY, PRICING_SPLIT, PricingRun
from parley.sources.sinks import append_run
from parley.sources.tables import load


def _client(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name or "client_factory")


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="parley", description=__doc__.splitlines()[0])
    ap.add_argument("--tables", required=True, help="folder holding <name>.parquet per source table, or a catalog database")
    ap.add_argument("--as-of", required=True, help="selection time, e.g. '2026-01-11 15:30'")
    ap.add_argument("--run-date", required=True, help="run date, e.g. 2026-01-11")
    ap.add_argument("--split", default=PRICING_SPLIT)
    ap.add_argument("--days", type=int, default=7)
    ap.add_argument("--mart", required=True, help="path of the pricing mart to append to")
    ap.add_argument("--outcomes", help="path for the per-dialog outcomes")
    ap.add_argument("--rejects", help="path for the refused elements")
    ap.add_argument("--client", help="module:function returning a prompt -> reply client")
    ap.add_argument("--parallelism", type=int, default=None)
    ap.add_argument("--call-log", help="path that keeps the model's calls; a stopped run goes on from it")
    ap.add_argument("--slices", type=int, default=8, help="parts in which dialogs are called, each kept once done")
    ap.add_argument("--max-attempts", type=int, default=3, help="tries for each dialog")
    ap.add_argument("--home-bank", default=HOME_BANK)
    ap.add_argument("--home-country", default=HOME_COUNTRY)
    args = ap.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("parley-pricing").getOrCreate()
    run = PricingRun(as_of=datetime.fromisoformat(args.as_of), run_date=date.fromisoformat(args.run_date),
                     split=args.split, days=args.days, max_attempts=args.max_attempts,
                     home_bank=args.home_bank, home_country=args.home_country)
    dialogs, phrases, aliases = (load(spark, args.tables, t) for t in ("dialogs", "phrases", "aliases"))
    if args.client:
        result = pricing.run_with_model(dialogs, phrases, aliases, _client(args.client), run,
                                        parallelism=args.parallelism, call_log=args.call_log, slices=args.slices)
    else:
        result = pricing.run_from_log(dialogs, phrases, load(spark, args.tables, "model_calls"), aliases, run)
    pricing.store_run(result, args.mart, run.as_of)
    if args.outcomes:
        append_run(result.outcomes, args.outcomes, run.run_date)
    if args.rejects:
        append_run(result.rejects, args.rejects, run.run_date)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
