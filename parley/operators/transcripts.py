"""From dialog headers and phrases to one ordered transcript per dialog.

A transcript is the dialog's lines ``speaker: text`` in phrase time order
(NULL times first, ties by speaker then text in code-point order), joined by
LF. A phrase with NULL text is not a line; one with a NULL speaker yields a
NULL line that is left out. Text is kept byte for byte.

Plan shape. The selected dialogs are few next to the phrases, so their ids
are semi-joined into the phrase scan (broadcast after a size check) before
anything is shuffled: phrases of other dialogs, a busy monitoring thread of
another business line included, never leave their scan task. Lines are then
gathered per dialog with one hash exchange and sorted inside the group.
A dialog delivered k times repeats each line k times, done on the gathered
array instead of by multiplying phrase rows in a join.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.text import ntz, speaker_line_expr
from parley.operators.joins import HOT_KEY_ROWS, heavy_keys, skew_join
from parley.operators.ordering import number_within

LINE_SEPARATOR = "\n"


# ---------------------------------------------------------------- filters


def filter_split(dialogs: DataFrame, split: str, column: str = "split_entityid") -> DataFrame:
    """Rows of one business line; exact, case-sensitive match, NULL never matches."""
    return dialogs.where(F.col(column) == F.lit(split))


def calendar_cutoff(as_of: datetime, days: int) -> datetime:
    """Midnight of ``as_of``'s date minus ``days`` days."""
    d: date = as_of.date() - timedelta(days=days)
    return datetime(d.year, d.month, d.day)


def rolling_cutoff(as_of: datetime, days: int) -> datetime:
    """``as_of`` minus exactly ``days`` days."""
    return as_of - timedelta(days=days)


def filter_calendar_days(dialogs: DataFrame, as_of: datetime, days: int = 7,
                         column: str = "startedat") -> DataFrame:
    """Rows started at or after midnight ``days`` days before ``as_of``'s date.

    No upper bound: later starts stay. NULL starts fail. The bound is a
    constant, so the filter reaches the Parquet scan.
    """
    return dialogs.where(F.col(column) >= ntz(calendar_cutoff(as_of, days)))


def filter_rolling_days(dialogs: DataFrame, as_of: datetime, days: int = 7,
                        column: str = "startedat") -> DataFrame:
    """Rows started at or after ``as_of`` minus ``days`` days, to the microsecond."""
    return dialogs.where(F.col(column) >= ntz(rolling_cutoff(as_of, days)))


def filter_text_present(phrases: DataFrame) -> DataFrame:
    """Phrases whose text is not NULL; empty and blank texts stay."""
    return phrases.where(F.col("text").isNotNull())


def select_dialogs(dialogs: DataFrame, split: str, as_of: datetime, days: int = 7,
                   lookback: str = "calendar") -> DataFrame:
    """Dialog rows of one line started within the look-back, repeats kept."""
    if lookback == "calendar":
        recent = filter_calendar_days(dialogs, as_of, days)
    elif lookback == "rolling":
        recent = filter_rolling_days(dialogs, as_of, days)
    else:
        raise ValueError(f"lookback must be 'calendar' or 'rolling', not {lookback!r}")
    return filter_split(recent, split)


# ------------------------------------------------------------ projections


def project_phrases(phrases: DataFrame) -> DataFrame:
    """The four columns a transcript needs, key and time renamed."""
    return phrases.select(
        F.col("dialog_entityid").alias("dialog_id"),
        F.col("startedat").alias("phrase_time"),
        "speakertype",
        "text",
    )


def speaker_line(phrases: DataFrame, sep: str = ": ") -> DataFrame:
    """One line per distinct phrase id: ``speaker: text``, NULL if either is NULL."""
    return phrases.select("object_id", speaker_line_expr(sep=sep).alias("line")).distinct()


# ------------------------------------------------------------------ joins


_JOINED = ("dialog_id", "phrase_id", "phrase_time", "speakertype", "text")


def join_drop_empty(selected: DataFrame, phrases: DataFrame) -> DataFrame:
    """Inner join of dialog rows to their phrases with text: one row per
    (dialog row, phrase row) pair.

    The phrases are the large, possibly skewed side and are joined with
    ``skew_join``; the dialog rows, repeats included, are the small side.
    """
    p = filter_text_present(phrases).select(
        F.col("dialog_entityid").alias("dialog_id"),
        F.col("object_id").alias("phrase_id"),
        F.col("startedat").alias("phrase_time"),
        "speakertype",
        "text",
    )
    d = selected.select(F.col("object_id").alias("dialog_id"))
    return skew_join(p, d, "dialog_id", "inner").select(*_JOINED)


def join_keep_empty(selected: DataFrame, phrases: DataFrame) -> DataFrame:
    """Left join of dialog rows to their phrases with text; a dialog with none
    survives as one row with NULL phrase columns per dialog row.

    Written as the inner join plus the padded rows of dialogs that have no
    phrase with text, so that the phrase side stays the one split by
    ``skew_join``; the ids with text are de-duplicated map-side first.
    """
    matched = join_drop_empty(selected, phrases)
    with_text = filter_text_present(phrases).select(F.col("dialog_entityid").alias("dialog_id")).distinct()
    d = selected.select(F.col("object_id").alias("dialog_id"))
    padded = d.join(with_text, "dialog_id", "left_anti").select(
        "dialog_id",
        F.lit(None).cast("long").alias("phrase_id"),
        F.lit(None).cast("timestamp_ntz").alias("phrase_time"),
        F.lit(None).cast("string").alias("speakertype"),
        F.lit(None).cast("string").alias("text"),
    )
    return matched.unionByName(padded)


# ---------------------------------------------------------------- windows


def number_phrases(joined: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Number each dialog's rows from 1 by time (NULLs first), then speaker,
    text and phrase id, so that the numbering is repeatable. Dialogs with
    more than ``hot_rows`` rows are numbered across several tasks."""
    order = [
        F.col("phrase_time").asc_nulls_first(),
        F.col("speakertype").asc_nulls_first(),
        F.col("text").asc_nulls_first(),
        F.col("phrase_id").asc_nulls_first(),
    ]
    return number_within(joined, "dialog_id", order, "phrase_order", hot_rows)


# ----------------------------------------------------------- aggregations


def line_item() -> Column:
    # Sort key then payload: the timed flag puts NULL times first.
    return F.when(
        F.col("speakertype").isNotNull() & F.col("text").isNotNull(),
        F.struct(
            F.col("startedat").isNotNull().alias("timed"),
            F.col("startedat").alias("t"),
            F.col("speakertype").alias("s"),
            F.col("text").alias("x"),
        ),
    )


def _sorted_lines(items: Column) -> Column:
    return F.transform(F.array_sort(items), lambda i: F.concat(i["s"], F.lit(": "), i["x"]))


def _lines_in_one_task(p: DataFrame, group: list[str]) -> DataFrame:
    grouped = p.groupBy(*group).agg(
        F.count_if(F.col("text").isNotNull()).alias("n_text"),
        F.collect_list(line_item()).alias("items"),
    )
    return grouped.select(*group, "n_text", _sorted_lines(F.col("items")).alias("lines"))


def _lines_across_tasks(p: DataFrame, group: list[str], partitions: int) -> DataFrame:
    """Lines of very busy groups, sorted by many tasks.

    The phrases are range-partitioned on (group, sort key), so one group is
    spread over consecutive partitions, each holding a contiguous stretch of
    its order. Each (partition, group) stretch is sorted on its own; the
    group's value is then the stretches concatenated in partition order.
    """
    key = [*[F.col(g) for g in group], F.col("startedat").isNotNull(), F.col("startedat"),
           F.col("speakertype"), F.col("text")]
    ranged = p.repartitionByRange(partitions, *key).withColumn("_part", F.spark_partition_id())
    stretches = ranged.groupBy("_part", *group).agg(
        F.count_if(F.col("text").isNotNull()).alias("_n"),
        F.collect_list(line_item()).alias("items"),
    ).select("_part", *group, "_n", _sorted_lines(F.col("items")).alias("_lines"))
    whole = stretches.groupBy(*group).agg(
        F.sum("_n").alias("n_text"),
        F.array_sort(F.collect_list(F.struct("_part", "_lines"))).alias("_stretches"),
    )
    return whole.select(
        *group,
        "n_text",
        F.flatten(F.transform("_stretches", lambda c: c["_lines"])).alias("lines"),
    )


def ordered_lines(p: DataFrame, group: list[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per group of phrase rows: ``n_text`` rows with text and ``lines`` in
    transcript order. Groups with more than ``hot_rows`` rows are sorted
    across several tasks; each group's result is still one row."""
    p = p.select(*group, "startedat", "speakertype", "text")
    hot = heavy_keys(p, group, hot_rows)
    if hot.limit(1).count() == 0:
        return _lines_in_one_task(p, group)
    hot = F.broadcast(hot)
    n = int(p.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cold = _lines_in_one_task(p.join(hot, group, "left_anti"), group)
    busy = _lines_across_tasks(p.join(hot, group, "left_semi"), group, n)
    return cold.unionByName(busy)


def dialog_lines(phrases: DataFrame, only: DataFrame | None = None,
                 all_phrases: bool = False, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per dialog: ``n_text`` phrases with text and ``lines`` in order.

    ``only`` (a frame with a ``dialog_id`` column, one row per id) restricts
    the phrases before the shuffle. By default only dialogs with a phrase
    with text appear; ``all_phrases`` keeps every dialog that has a phrase.
    """
    p = phrases if all_phrases else filter_text_present(phrases)
    if only is not None:
        ids = only.select(F.col("dialog_id").alias("dialog_entityid"))
        p = skew_join(p, ids, "dialog_entityid", "left_semi")
    return ordered_lines(p.withColumnRenamed("dialog_entityid", "dialog_id"), ["dialog_id"], hot_rows)


def repeat_lines(lines: Column, k: Column) -> Column:
    return F.when(k == 1, lines).otherwise(F.flatten(F.transform(lines, lambda l: F.array_repeat(l, k.cast("int")))))


def dialog_multiplicity(selected: DataFrame) -> DataFrame:
    """One row per selected dialog id with ``k``, its number of qualifying rows."""
    return selected.groupBy(F.col("object_id").alias("dialog_id")).agg(F.count(F.lit(1)).alias("k"))


def collect_ordered(selected: DataFrame, phrases: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Per selected dialog, its lines as an ordered array; ``[]`` when it has none.

    Each line appears once per qualifying dialog row, and once per repeated
    phrase row. With ``keep_empty`` false, dialogs without any phrase with
    text are dropped.
    """
    counts = dialog_multiplicity(selected)
    lines = dialog_lines(phrases, counts)
    joined = counts.join(lines, "dialog_id", "left" if keep_empty else "inner")
    arr = F.coalesce(repeat_lines(F.col("lines"), F.col("k")), F.array().cast("array<string>"))
    return joined.select("dialog_id", arr.alias("lines"))


def join_lines(lines_df: DataFrame, sep: str = LINE_SEPARATOR) -> DataFrame:
    """Join a ``lines`` array into ``full_dialog_text``; no line gives ``''``."""
    return lines_df.select("dialog_id", F.array_join("lines", sep).alias("full_dialog_text"))


def recent_transcripts(dialogs: DataFrame, phrases: DataFrame, split: str, as_of: datetime,
                       days: int = 7, lookback: str = "calendar",
                       keep_empty: bool = True) -> DataFrame:
    """Transcripts of one business line's recent dialogs.

    ``lookback='calendar'`` counts whole days back from midnight;
    ``'rolling'`` counts back from the as-of time. With ``keep_empty`` a
    dialog without usable phrases gets ``''``; without it, such a dialog is
    dropped (one whose text-bearing phrases all lack a speaker still gets
    ``''``).
    """
    selected = select_dialogs(dialogs, split, as_of, days, lookback)
    return join_lines(collect_ordered(selected, phrases, keep_empty))


def assemble_transcripts(dialogs: DataFrame, phrases: DataFrame, split: str,
                         only: DataFrame | None = None) -> DataFrame:
    """Transcript of every dialog of one line that has phrases, whatever its
    dates. The number of header rows does not repeat lines here. ``only``
    (a frame of ``dialog_id``) limits the work to those dialogs."""
    line_ids = filter_split(dialogs, split).select(F.col("object_id").alias("dialog_id")).distinct()
    if only is not None:
        line_ids = line_ids.join(only.select("dialog_id").distinct(), "dialog_id", "left_semi")
    return join_lines(dialog_lines(phrases, line_ids, all_phrases=True))
