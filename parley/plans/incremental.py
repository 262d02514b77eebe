"""Daily runs that call the model only for dialogs that have changed.

The look-back windows of daily runs overlap, so most dialogs of a run were
already sent by an earlier one. Where a dialog's transcript is still the same,
its last reply is taken over; only new, changed and unanswered dialogs are sent.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import date_lit, ntz
from parley.operators.replies import classify_outcome, is_success, select_final_reply
from parley.operators.transcripts import select_dialogs
from parley.plans.pricing import PricingResult, backfill_transcripts, call_pending, finish_run
from parley.runtime import materialize, read_if_written
from parley.schemas import MODEL_CALLS
from parley.settings import RECORDED_RUN_DATES, RUN_START_TIME, PricingRun
from parley.sources.sinks import write_mart

# Outcomes of a reply that answers the question, with offers or without.
ANSWERED = ("ok", "no_data", "empty_array")


def answered_runs(calls: DataFrame, max_attempts: int = 3) -> DataFrame:
    """``run_date, dialog_id`` of every run that answered a dialog. The outcomes
    are stored first: a filter on them would decode each reply several times."""
    outcomes = classify_outcome(select_final_reply(calls, max_attempt=max_attempts, by_run=True))
    outcomes = materialize(outcomes.select("run_date", "dialog_id", "status"))
    return outcomes.where(F.col("status").isin(*ANSWERED)).select("run_date", "dialog_id")


def plan_incremental_run(dialogs: DataFrame, phrases: DataFrame, calls: DataFrame, run: PricingRun,
                         run_dates=RECORDED_RUN_DATES, start_time=RUN_START_TIME) -> DataFrame:
    """What the run of ``run.run_date`` has to do for each dialog it selects.

    ``last_answered`` is the latest of the earlier ``run_dates`` whose calls
    answered the dialog. ``state`` is ``unanswered`` without one, ``unchanged``
    when the dialog has the same transcript, character by character, as that run
    saw, and ``changed`` otherwise. Unchanged dialogs need no call.

    The transcripts of all runs are built in one pass and each is reduced to a
    digest at once, so no text is shuffled to be compared.
    """
    earlier = [d for d in run_dates if d < run.run_date]
    seen = backfill_transcripts(dialogs, phrases, run, [*earlier, run.run_date], start_time)
    digest = F.struct("run_date", F.sha2("full_dialog_text", 256).alias("digest"))
    texts = seen.groupBy("dialog_id").agg(F.map_from_entries(F.collect_list(digest)).alias("texts"))
    now = F.try_element_at("texts", date_lit(run.run_date))
    texts = texts.where(now.isNotNull())
    past = calls.where(F.col("run_date").isin(*[date_lit(d) for d in earlier])) if earlier else calls.limit(0)
    last = answered_runs(past, run.max_attempts).groupBy("dialog_id").agg(F.max("run_date").alias("last_answered"))
    state = (
        F.when(F.col("last_answered").isNull(), "unanswered")
        .when(F.try_element_at("texts", F.col("last_answered")) == now, "unchanged")
        .otherwise("changed")
    )
    return texts.join(last, "dialog_id", "left").select("dialog_id", "last_answered", state.alias("state"))


def carried_calls(plan: DataFrame, calls: DataFrame, run: PricingRun) -> DataFrame:
    """The answers that unchanged dialogs take over, as calls of this run: the
    body of the call that answered them last, with no waiting time."""
    good = is_success() & F.col("attempt").between(1, run.max_attempts)
    first = F.min(F.struct("attempt", "requested_at", "call_id", "status", "body")).alias("first")
    answers = calls.where(good).groupBy("dialog_id", F.col("run_date").alias("last_answered")).agg(first)
    answers = plan.where("state = 'unchanged'").join(answers, ["dialog_id", "last_answered"])
    values = {
        "call_id": F.xxhash64(date_lit(run.run_date), "dialog_id", F.lit("carried")),
        "dialog_id": F.col("dialog_id"),
        "run_date": date_lit(run.run_date),
        "attempt": F.lit(1),
        "requested_at": F.col("first.requested_at"),
        "status": F.col("first.status"),
        "body": F.col("first.body"),
        "latency_ms": F.lit(0),
    }
    return answers.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in MODEL_CALLS.fields])


def run_incremental(dialogs: DataFrame, phrases: DataFrame, aliases: DataFrame, client_factory, run: PricingRun,
                    call_log: str, run_dates: list[date], start_time=RUN_START_TIME, template=None,
                    parallelism: int | None = None, slices: int = 8) -> PricingResult:
    """The pricing job with a live model, sending only dialogs that need it.

    ``call_log`` holds the calls of earlier runs, among them ``run_dates``, and
    gets this run's: first the answers taken over, then the new calls. A run that
    stopped can be started again with the same log and repeats neither.
    """
    spark = dialogs.sparkSession
    start = ntz(datetime(run.run_date.year, run.run_date.month, run.run_date.day, *start_time))
    dialogs, phrases = (t.where(F.col("loaded_at") <= start) for t in (dialogs, phrases))
    calls = read_if_written(spark, call_log)
    if calls is not None:
        plan = plan_incremental_run(dialogs, phrases, calls, run, run_dates, start_time)
        begun = calls.where(F.col("run_date") == date_lit(run.run_date)).select("dialog_id")
        carried = materialize(carried_calls(plan.join(begun, "dialog_id", "left_anti"), calls, run))
        write_mart(carried, call_log, "append")
    transcripts = materialize(backfill_transcripts(dialogs, phrases, run, [run.run_date], start_time).drop("run_date"))
    calls = call_pending(transcripts, client_factory, run, call_log, template, parallelism, slices)
    replies = select_final_reply(calls, run.run_date, run.max_attempts).join(transcripts.select("dialog_id"), "dialog_id", "left_semi")
    as_of = datetime(run.run_date.year, run.run_date.month, run.run_date.day, *start_time)
    selected = select_dialogs(dialogs, run.split, as_of, run.days)
    return finish_run(selected, phrases, lambda: transcripts, replies, aliases, run)
