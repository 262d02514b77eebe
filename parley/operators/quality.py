"""Data quality: de-duplication, validation, stage counts and size profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import is_blank
from parley.operators.joins import skew_join
from parley.runtime import broadcast_if_small

log = logging.getLogger("parley")


class MissingStage(RuntimeError):
    """A stage of a job produced no dataset at all."""


def latest_dialog_version(dialogs: DataFrame) -> DataFrame:
    """One row per dialog id: the delivery with the greatest ``loaded_at``.

    Deliveries equal in id and load time are copies, so the maximum of the
    whole row ordered by load time picks one exactly; a later delivery wins
    even where its fields are NULL. The maximum is aggregated partially
    before the exchange.
    """
    others = [c for c in dialogs.columns if c not in ("object_id", "loaded_at")]
    latest = dialogs.groupBy("object_id").agg(F.max(F.struct("loaded_at", *others)).alias("_row"))
    return latest.select("object_id", *[F.col(f"_row.{c}").alias(c) for c in others],
                         F.col("_row.loaded_at").alias("loaded_at")).select(*dialogs.columns)


def dedupe_phrases(phrases: DataFrame) -> DataFrame:
    """One row per phrase id.

    Repeated deliveries of a phrase are equal rows, so the distinct rows are
    exactly one per id. ``distinct`` groups on the whole row with hash
    aggregation, map-side first; a subset de-duplication would need
    ``first()`` over strings, which Spark can only run sort-based.
    """
    return phrases.distinct()


def quarantine_dialogs(dialogs: DataFrame, splits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split dialog header rows into (failing rows with ``reason``, clean rows).

    Checks, first that fails: null_start, null_split, unknown_split (exact,
    case-sensitive match against the split table), start_after_load. An open
    dialog is not a failure. Repeats are kept on both sides.
    """
    known = splits.select(F.col("split_entityid").alias("_known")).distinct()
    d = dialogs.join(broadcast_if_small(known), dialogs["split_entityid"] == known["_known"], "left")
    reason = (
        F.when(F.col("startedat").isNull(), F.lit("null_start"))
        .when(F.col("split_entityid").isNull(), F.lit("null_split"))
        .when(F.col("_known").isNull(), F.lit("unknown_split"))
        .when(F.col("startedat") > F.col("loaded_at"), F.lit("start_after_load"))
    )
    d = d.withColumn("reason", reason).drop("_known")
    return d.where(F.col("reason").isNotNull()), d.where(F.col("reason").isNull()).drop("reason")


def quarantine_phrases(phrases: DataFrame, dialogs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split phrase rows into (failing rows with ``reason``, clean rows).

    Checks, first that fails: orphan (no dialog row with that id), null_time,
    null_speaker, null_text, blank_text (empty or Unicode white space only).

    The orphan test is a left join on the dialog id. A single busy dialog can
    hold a large share of all phrases, so the join is a ``skew_join``: heavy
    dialogs are matched by broadcast, the rest by a shuffle join.
    """
    ids = dialogs.select(F.col("object_id").alias("dialog_entityid"), F.lit(True).alias("_dialog")).distinct()
    p = skew_join(phrases, ids, "dialog_entityid", "left")
    reason = (
        F.when(F.col("_dialog").isNull(), F.lit("orphan"))
        .when(F.col("startedat").isNull(), F.lit("null_time"))
        .when(F.col("speakertype").isNull(), F.lit("null_speaker"))
        .when(F.col("text").isNull(), F.lit("null_text"))
        .when(is_blank("text"), F.lit("blank_text"))
    )
    p = p.withColumn("reason", reason).select(*phrases.columns, "reason")
    return p.where(F.col("reason").isNotNull()), p.where(F.col("reason").isNull()).drop("reason")


def late_phrases(phrases: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Dialogs with phrases loaded more than ``max_delay_hours`` after they
    were said: ``n_late`` and ``max_delay_seconds`` (whole seconds, down).

    Phrases are de-duplicated on their id first (an even shuffle), then
    counted per dialog with partial aggregation, so a busy dialog is reduced
    map-side before its single reducer.
    """
    p = phrases.select("object_id", "dialog_entityid", "startedat", "loaded_at").distinct()
    p = p.where(F.col("startedat").isNotNull())
    late = p.where(F.col("loaded_at") > F.col("startedat") + F.expr(f"INTERVAL {int(max_delay_hours)} HOURS"))
    delay = F.expr("timestampdiff(SECOND, startedat, loaded_at)")
    return late.groupBy(F.col("dialog_entityid").alias("dialog_id")).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(delay).cast("long").alias("max_delay_seconds"),
    )


def transcript_length_profile(phrases: DataFrame) -> DataFrame:
    """Per dialog: phrases, phrases with text, characters (code points),
    distinct speakers (case-sensitive) and first and last phrase time.

    Copies of a phrase agree in every column, so grouping on the id with the
    dialog, speaker and time de-duplicates them while reducing each text to
    its length: the long texts never enter a shuffle. The per-dialog totals
    are then aggregated map-side, so even the busiest dialog reaches its
    reducer as one partial row per task.
    """
    per_phrase = phrases.groupBy("dialog_entityid", "object_id", "speakertype", "startedat").agg(
        F.max(F.char_length("text")).alias("_chars"),
        F.max(F.col("text").isNotNull().cast("int")).alias("_has_text"),
    )
    return per_phrase.groupBy(F.col("dialog_entityid").alias("dialog_id")).agg(
        F.count(F.lit(1)).alias("n_phrases"),
        F.sum("_has_text").cast("long").alias("n_text"),
        F.coalesce(F.sum("_chars"), F.lit(0)).cast("long").alias("n_chars"),
        F.count_distinct("speakertype").cast("int").alias("n_speakers"),
        F.min("startedat").alias("first_time"),
        F.max("startedat").alias("last_time"),
    )


def stage_check(stages: dict[str, DataFrame | None]) -> DataFrame:
    """Row and column counts per stage: ``stage, n_rows, n_cols, is_empty``.

    A stage given as None has no dataset, which is an error. The counts stay
    lazy: one small aggregate per stage, unioned.
    """
    missing = [name for name, df in stages.items() if df is None]
    if missing:
        raise MissingStage(f"no data for stage(s): {', '.join(missing)}")
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("stage"),
            "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_cols"),
            (F.col("n_rows") == 0).alias("is_empty"),
        )
        for name, df in stages.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warn_empty_stages(report: DataFrame) -> list[str]:
    """Log a warning for each empty stage of a ``stage_check`` report (one row
    per stage, so collecting it is cheap) and return their names."""
    empty = [r["stage"] for r in report.where(F.col("is_empty")).select("stage").collect()]
    for name in empty:
        log.warning("stage %s is empty", name)
    return empty


def count_offers(offers: DataFrame) -> DataFrame:
    """Offers per dialog, plus a total row whose ``dialog_id`` is NULL,
    also when there are none."""
    n = F.count(F.lit(1)).alias("n_offers")
    total = offers.agg(n).select(F.lit(None).cast(offers.schema["dialog_id"].dataType).alias("dialog_id"), "n_offers")
    return offers.groupBy("dialog_id").agg(n).unionByName(total)


def checked(df: DataFrame | None, stage: str) -> DataFrame:
    """Materialise one stage's result and check it: a missing result is an
    error, an empty one is logged as a warning, and its rows and columns are
    logged. Counting the materialised rows does not compute the stage again."""
    if df is None:
        raise MissingStage(f"no data for stage {stage}")
    from parley.runtime import materialize

    out = materialize(df)
    rows = out.count()
    log.info("stage %s: %d rows, %d columns", stage, rows, len(out.columns))
    if not rows:
        log.warning("stage %s is empty", stage)
    return out
