"""Rebuilding the pricing mart from the logged replies of past daily runs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import date_lit
from parley.operators.offers import conform_records
from parley.operators.replies import classify_outcome, explode_records, select_final_reply
from parley.plans.incremental import ANSWERED
from parley.plans.pricing import dialogs_by_run
from parley.runtime import materialize
from parley.settings import RUN_START_TIME, PricingRun
from parley.sources.sinks import upsert_mart
from parley.sources.tables import load

RUN_KEYS = ("run_date", "dialog_id")


def classified_by_run(calls: DataFrame, max_attempts: int = 3) -> DataFrame:
    """The final reply and outcome of each dialog in each run of ``calls``,
    decoded once and stored."""
    return materialize(classify_outcome(select_final_reply(calls, max_attempt=max_attempts, by_run=True)))


def records_by_run(classified: DataFrame, aliases: DataFrame, run: PricingRun) -> DataFrame:
    """``conform_records`` of several runs, each row with its ``run_date``."""
    return conform_records(explode_records(classified, RUN_KEYS), aliases, run.home_bank, run.home_country, RUN_KEYS)


def last_answers(dialogs: DataFrame, calls: DataFrame, aliases: DataFrame, run: PricingRun, first: date, last: date,
                 start_time=RUN_START_TIME) -> tuple[DataFrame, DataFrame]:
    """What the runs from ``first`` to ``last`` leave in the mart.

    Returns the dialogs that at least one run selected and had answered, with
    the last such ``run_date``, and the offers that run found in them. Applying
    the runs one after another comes to the same, since each replaces all rows
    of the dialogs it has answers for.
    """
    days = [first + timedelta(days=n) for n in range((last - first).days + 1)]
    calls = calls.where(F.col("run_date").between(date_lit(first), date_lit(last)))
    classified = classified_by_run(calls, run.max_attempts)
    selected = dialogs_by_run(dialogs, run, days, start_time).select(*RUN_KEYS)
    answered = classified.where(F.col("status").isin(*ANSWERED)).select(*RUN_KEYS).join(selected, list(RUN_KEYS))
    answered = materialize(answered.groupBy("dialog_id").agg(F.max("run_date").alias("run_date")))
    records = records_by_run(classified.join(answered, list(RUN_KEYS), "left_semi"), aliases, run)
    hour, minute = start_time
    loaded_at = F.col("run_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour), mins=F.lit(minute))
    return answered, records.where("accepted").withColumn("loaded_at", loaded_at)


def backfill_price_mart(spark, tables: str, target: str, run: PricingRun, first: date, last: date) -> DataFrame:
    """Bring the mart at ``target`` up to date with all runs from ``first`` to
    ``last``, store it and return its content.

    ``tables`` is a folder or a catalog database with dialogs, model_calls and
    aliases; ``target`` is a path or a catalog table. A dialog's rows are
    replaced by the offers of the last run that answered it, perhaps by none; a
    dialog without an answer keeps its rows. A second start changes nothing.
    """
    dialogs, calls, aliases = (load(spark, tables, name) for name in ("dialogs", "model_calls", "aliases"))
    answered, offers = last_answers(dialogs, calls, aliases, run, first, last)
    return upsert_mart(spark, target, offers, answered)
