"""The flagship job: a pricing mart of competitors' transfer fees from dialogs.

Stages:

1. select the business line's dialogs of the look-back (whole calendar days);
2. assemble one transcript per dialog;
3. obtain one reply per dialog, from a live model (``run_with_model``) or from
   the model-call log of a past run (``run_from_log``);
4. classify each reply and decode the JSON array of offers;
5. conform every array element into mart fields or a reject reason.

Replies and conformed records are materialised once, right after they are
made, so the mart, the rejects, the outcomes and every count read the same
rows and no model is ever called twice for a dialog by a later action.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import date_lit, ntz
from parley.operators.inference import infer_tolerant, render_prompt
from parley.operators.joins import HOT_KEY_ROWS, skew_join
from parley.operators.masking import mask_numbers
from parley.operators.offers import accepted_offers, conform_records, rejected_records
from parley.operators.quality import stage_check, warn_empty_stages
from parley.operators.replies import classify_outcome, explode_records, select_final_reply
from parley.operators.transcripts import (
    calendar_cutoff,
    collect_ordered,
    dialog_multiplicity,
    filter_split,
    filter_text_present,
    join_lines,
    ordered_lines,
    repeat_lines,
    select_dialogs,
)
from parley.runtime import broadcast_if_small, materialize, read_if_written, run_folder
from parley.schemas import MODEL_CALLS
from parley.sources.sinks import write_if_nonempty, write_mart
from parley.settings import RECORDED_RUN_DATES, RUN_START_TIME, PricingRun

log = logging.getLogger("parley")


@dataclass
class PricingResult:
    """Outputs of one run. ``mart`` is what is stored; the others explain it."""

    selected: DataFrame      # qualifying dialog rows, repeats kept
    phrases_present: DataFrame
    make_transcripts: Callable[[], DataFrame]  # builds ``transcripts`` when first asked for
    replies: DataFrame       # dialog_id, n_attempts, success_attempt, reply
    classified: DataFrame    # replies + method, decoded, json_type, n_items, status
    conformed: DataFrame     # one row per array element of ok replies
    mart: DataFrame          # accepted offers
    rejects: DataFrame       # dialog_id, pos, reject_reason
    outcomes: DataFrame      # one status per selected dialog

    @cached_property
    def transcripts(self) -> DataFrame:
        """(dialog_id, full_dialog_text); the phrases are read only if this is used."""
        return self.make_transcripts()

    def stages(self) -> dict[str, DataFrame]:
        return {
            "dialogs_selected": self.selected,
            "phrases_present": self.phrases_present,
            "transcripts": self.transcripts,
            "replies": self.replies,
            "mart": self.mart,
        }


def select_transcripts(dialogs: DataFrame, phrases: DataFrame, run: PricingRun):
    """Qualifying dialog rows and their transcripts (calendar look-back,
    dialogs without phrases kept with ``''``)."""
    selected = select_dialogs(dialogs, run.split, run.as_of, run.days, "calendar")
    transcripts = join_lines(collect_ordered(selected, phrases, keep_empty=True))
    return selected, transcripts


def dialog_outcomes(selected_ids: DataFrame, classified: DataFrame, conformed: DataFrame) -> DataFrame:
    """One row per selected dialog: status (``not_called`` without a call in
    the run), decoded array length, accepted and refused element counts."""
    accepted = conformed.groupBy("dialog_id").agg(
        F.count_if(F.col("accepted")).cast("int").alias("n_accepted")
    )
    out = selected_ids.join(classified.select("dialog_id", "status", "n_items"), "dialog_id", "left")
    out = out.join(accepted, "dialog_id", "left")
    n_items = F.when(F.col("status") == "ok", F.col("n_items")).otherwise(F.lit(0)).cast("int")
    n_acc = F.coalesce(F.col("n_accepted"), F.lit(0)).cast("int")
    return out.select(
        "dialog_id",
        F.coalesce(F.col("status"), F.lit("not_called")).alias("status"),
        n_items.alias("n_items"),
        n_acc.alias("n_accepted"),
        (n_items - n_acc).cast("int").alias("n_rejected"),
    )


def finish_run(selected: DataFrame, phrases: DataFrame, make_transcripts: Callable[[], DataFrame],
               replies: DataFrame, aliases: DataFrame, run: PricingRun,
               keep_records: bool = True) -> PricingResult:
    """Classify, decode and conform replies of the selected dialogs.

    Classified replies are always materialised. ``keep_records`` also
    materialises the conformed records, which pays off when several outputs
    (mart, rejects, outcomes, stage counts) read them; a caller that reads
    only one output can skip it.
    """
    ids = dialog_multiplicity(selected).select("dialog_id")
    classified = materialize(classify_outcome(replies))
    conformed = conform_records(explode_records(classified), aliases, run.home_bank, run.home_country)
    if keep_records:
        conformed = materialize(conformed)
    return PricingResult(
        selected=selected,
        phrases_present=filter_text_present(phrases),
        make_transcripts=make_transcripts,
        replies=replies,
        classified=classified,
        conformed=conformed,
        mart=accepted_offers(conformed),
        rejects=rejected_records(conformed),
        outcomes=dialog_outcomes(ids, classified, conformed),
    )


def run_from_log(dialogs: DataFrame, phrases: DataFrame, calls: DataFrame, aliases: DataFrame,
                 run: PricingRun, keep_records: bool = True) -> PricingResult:
    """The whole job with the logged replies of ``run.run_date`` standing in
    for the model. Dialogs outside the selection are ignored even when they
    have replies; selected dialogs without a reply give no offers."""
    selected = select_dialogs(dialogs, run.split, run.as_of, run.days, "calendar")
    ids = dialog_multiplicity(selected).select("dialog_id")
    replies = select_final_reply(calls, run.run_date, run.max_attempts)
    replies = replies.join(broadcast_if_small(ids), "dialog_id", "left_semi")
    transcripts = lambda: select_transcripts(dialogs, phrases, run)[1]
    return finish_run(selected, phrases, transcripts, replies, aliases, run, keep_records)


def pending_dialogs(selected_ids: DataFrame, calls: DataFrame, run: PricingRun) -> DataFrame:
    """Selected dialogs that still need a model call after a run stopped.

    A dialog is done when it has a 2xx call with attempt 1..``max_attempts``,
    and exhausted after ``max_attempts`` calls; every other selected dialog is
    pending, with ``attempts_made`` its distinct calls so far (0 if none).
    Restarting with only these dialogs repeats no successful call.
    """
    c = calls.where(F.col("run_date") == date_lit(run.run_date))
    good = F.col("status").between(200, 299) & F.col("attempt").between(1, run.max_attempts)
    per_dialog = c.groupBy("dialog_id").agg(
        F.count_distinct("call_id").cast("int").alias("attempts_made"),
        F.max(good).alias("succeeded"),
    )
    out = selected_ids.join(per_dialog, "dialog_id", "left")
    made = F.coalesce(F.col("attempts_made"), F.lit(0)).cast("int")
    pending = ~F.coalesce(F.col("succeeded"), F.lit(False)) & (made < run.max_attempts)
    return out.where(pending).select("dialog_id", made.alias("attempts_made"))


def dialogs_by_run(dialogs: DataFrame, run: PricingRun, run_dates=RECORDED_RUN_DATES,
                   start_time=RUN_START_TIME) -> DataFrame:
    """The dialogs each daily run selected: ``run_date, dialog_id``, the run's
    start ``as_of`` and ``k``, the dialog's qualifying rows.

    A run at ``start_time`` of its date saw only rows loaded by then. Each
    dialog row is expanded into the runs it qualifies for (loaded in time,
    started within that run's look-back), a literal array filtered per row,
    so the dialog table is read once for all runs.
    """
    runs = []
    for d in run_dates:
        as_of = datetime(d.year, d.month, d.day, *start_time)
        runs.append(F.struct(
            date_lit(d).alias("run_date"),
            ntz(as_of).alias("as_of"),
            ntz(calendar_cutoff(as_of, run.days)).alias("cutoff"),
        ))
    line = filter_split(dialogs, run.split)
    qualifying = F.filter(
        F.array(*runs),
        lambda r: (F.col("loaded_at") <= r["as_of"]) & (F.col("startedat") >= r["cutoff"]),
    )
    pairs = line.select(F.col("object_id").alias("dialog_id"), F.explode(qualifying).alias("r"))
    return pairs.groupBy(F.col("r.run_date").alias("run_date"), "dialog_id").agg(
        F.first("r.as_of").alias("as_of"), F.count(F.lit(1)).alias("k")
    )


def backfill_transcripts(dialogs: DataFrame, phrases: DataFrame, run: PricingRun,
                         run_dates=RECORDED_RUN_DATES, start_time=RUN_START_TIME,
                         hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Calendar-day transcripts as each daily run saw them, see
    ``dialogs_by_run``. Phrases are joined to the (run, dialog) pairs and kept
    when loaded by that run's start."""
    k = dialogs_by_run(dialogs, run, run_dates, start_time)
    p = filter_text_present(phrases).select(
        F.col("dialog_entityid").alias("dialog_id"), "startedat", "speakertype", "text", "loaded_at"
    )
    seen = skew_join(p, k.select("run_date", "dialog_id", "as_of"), "dialog_id", "inner")
    seen = seen.where(F.col("loaded_at") <= F.col("as_of"))
    out = k.join(ordered_lines(seen, ["run_date", "dialog_id"], hot_rows), ["run_date", "dialog_id"], "left")
    text = F.coalesce(F.array_join(repeat_lines(F.col("lines"), F.col("k")), "\n"), F.lit(""))
    return out.select("run_date", "dialog_id", text.alias("full_dialog_text"))


def _as_logged(called: DataFrame, run: PricingRun) -> DataFrame:
    """The calls behind ``infer_tolerant``'s rows in the layout of the call log,
    one row for each attempt. A failed attempt has no status."""
    calls = called.withColumn("attempt", F.explode(F.sequence(F.col("attempts_made") + 1, "attempts")))
    answered = F.col("error").isNull() & (F.col("attempt") == F.col("attempts"))
    message = F.struct(F.struct(F.col("reply").alias("content")).alias("message"))
    body = F.when(answered, F.to_json(F.struct(F.array(message).alias("choices"))))
    values = {
        "call_id": F.xxhash64(date_lit(run.run_date), "dialog_id", "attempt"),
        "dialog_id": F.col("dialog_id"),
        "run_date": date_lit(run.run_date),
        "attempt": F.col("attempt"),
        "requested_at": F.current_timestamp(),
        "status": F.when(answered, F.lit(200)),
        "body": F.coalesce(body, F.to_json(F.struct("error"))),
        "latency_ms": F.lit(None),
    }
    return calls.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in MODEL_CALLS.fields])


def call_pending(transcripts: DataFrame, client_factory, run: PricingRun, call_log: str, template=None,
                 parallelism: int | None = None, slices: int = 8) -> DataFrame:
    """Prompt the model for every transcript that ``call_log`` does not answer
    yet, and return the log's calls. Card, contract and account numbers are
    masked first, see ``mask_numbers``; nobody outside the bank gets them.

    The dialogs are called in ``slices`` parts, each appended to the log once
    it is done. A run that stops can be started again with the same log: only
    the slice it stopped in is called a second time.
    """
    spark = transcripts.sparkSession
    logged = read_if_written(spark, call_log)
    if logged is None:
        logged = spark.createDataFrame([], MODEL_CALLS)
    pending = pending_dialogs(transcripts.select("dialog_id").distinct(), logged, run)
    prompts = materialize(render_prompt(mask_numbers(transcripts), template).join(pending, "dialog_id"))
    part = F.pmod(F.xxhash64("dialog_id"), F.lit(slices))
    for i in range(slices):
        called = infer_tolerant(prompts.where(part == i), client_factory, parallelism, run.max_attempts,
                                made_col="attempts_made")
        write_mart(_as_logged(called, run), call_log, "append")
    return spark.read.schema(MODEL_CALLS).parquet(call_log)


def run_with_model(dialogs: DataFrame, phrases: DataFrame, aliases: DataFrame, client_factory,
                   run: PricingRun, template=None, parallelism: int | None = None,
                   call_log: str | None = None, slices: int = 8) -> PricingResult:
    """The whole job with a live chat model.

    Each selected dialog's prompt is sent with up to ``run.max_attempts`` tries
    and the calls are kept in ``call_log``, see ``call_pending``; give the same
    path again to go on after a stop. Without a path the log goes when the
    session ends. Replies are read from the log, so later actions never call
    the model again. A dialog whose calls all failed gets ``call_error``.
    """
    selected, transcripts = select_transcripts(dialogs, phrases, run)
    transcripts = materialize(transcripts)
    log_path = call_log or run_folder(dialogs.sparkSession)
    calls = call_pending(transcripts, client_factory, run, log_path, template, parallelism, slices)
    replies = select_final_reply(calls, run.run_date, run.max_attempts)
    replies = replies.join(transcripts.select("dialog_id"), "dialog_id", "left_semi")
    return finish_run(selected, phrases, lambda: transcripts, replies, aliases, run)


def store_run(result: PricingResult, target: str, loaded_at: datetime, mode: str = "append") -> bool:
    """Report the run's stage counts (warning on empty stages) and store its
    offers at ``target`` only when there are any; with none the target is
    left untouched. The echo flag is not a mart column: every offer already
    carries the dialog its reply came from. Returns whether rows were written."""
    warn_empty_stages(materialize(stage_check(result.stages())))
    rows = result.mart.drop("id_mismatch").withColumn(
        "loaded_at", F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    )
    return write_if_nonempty(rows, target, mode)
