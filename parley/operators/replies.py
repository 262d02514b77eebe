"""From logged model calls to decoded reply arrays, with one outcome per dialog.

Order of precedence for a dialog's outcome, first that applies:

1. ``call_error``  no reply (every attempt failed, or the body held no text);
2. ``no_data``     the reply contains the no-data phrase, even beside JSON;
3. ``unparseable`` neither recovery method decoded strict JSON;
4. ``not_array``   the decoded value is not an array;
5. ``empty_array`` it is an empty array;
6. ``ok``.

Recovery: method 1 takes the first Markdown fence tagged ``json``; method 2,
tried only when method 1 gave nothing (no fence, invalid JSON or JSON
``null``), cuts from the first ``[`` to the last ``]`` of the first line
holding a ``]``. A fenced object or ``[]`` therefore blocks method 2.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.json import (
    allow_repeated_keys,
    bracket_candidate,
    chat_reply,
    fenced_json,
    json_root_kind,
    json_valid,
    quote_numbers,
    unquote_numbers,
    variant_kind,
)
from parley.functions.text import date_lit
from parley.settings import NO_DATA_PHRASE


def is_success(status="status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.between(200, 299)


def read_chat_response(calls: DataFrame) -> DataFrame:
    """One row per distinct call: ``ok``, ``reply`` and ``error`` added.

    Repeated deliveries of a call are equal rows, so whole-row ``distinct``
    (hash-aggregated) leaves one per call id.

    A 2xx body is read as JSON and ``reply`` is the string at choices, first
    element, message, content. ``error`` is NULL when ok, ``no_response`` when
    no status came back, ``bad_body`` for a 2xx body without a reply text, and
    the body as stored for any other status.
    """
    allow_repeated_keys(calls.sparkSession)
    c = calls.distinct()
    success = is_success()
    reply = F.when(success, chat_reply("body"))
    return (
        c.withColumn("reply", reply)
        .withColumn("ok", F.coalesce(success & F.col("reply").isNotNull(), F.lit(False)))
        .withColumn(
            "error",
            F.when(F.col("ok"), F.lit(None).cast("string"))
            .when(F.col("status").isNull(), F.lit("no_response"))
            .when(success, F.lit("bad_body"))
            .otherwise(F.col("body")),
        )
    )


def select_final_reply(calls: DataFrame, run_date: date | None = None, max_attempt: int = 3,
                       by_run: bool = False) -> DataFrame:
    """Per dialog of one run: its number of distinct calls and the reply of its
    first successful attempt within the retry budget.

    The first success is the smallest attempt in 1..``max_attempt`` with a
    2xx status, ties broken by earlier request time, then smaller call id.
    One exchange on the group key: the distinct count and the minimum are
    both aggregated partially before it. With ``by_run`` the groups are
    (run_date, dialog_id) over every run in ``calls``.
    """
    allow_repeated_keys(calls.sparkSession)
    c = calls if run_date is None else calls.where(F.col("run_date") == date_lit(run_date))
    good = is_success() & F.col("attempt").between(1, max_attempt)
    first = F.min(F.when(good, F.struct("attempt", "requested_at", "call_id", "body")))
    keys = ["run_date", "dialog_id"] if by_run else ["dialog_id"]
    agg = c.groupBy(*keys).agg(
        F.count_distinct("call_id").cast("int").alias("n_attempts"),
        first.alias("first"),
    )
    return agg.select(
        *keys,
        "n_attempts",
        F.col("first.attempt").alias("success_attempt"),
        chat_reply(F.col("first.body")).alias("reply"),
    )


def flag_no_data(replies: DataFrame, sentinel: str = NO_DATA_PHRASE) -> DataFrame:
    """``has_sentinel``: the reply holds the exact, case-sensitive no-data phrase."""
    return replies.withColumn("has_sentinel", F.col("reply").contains(sentinel))


def extract_fenced_json(replies: DataFrame) -> DataFrame:
    """``fenced``: body of the first fence tagged json, or NULL."""
    return replies.withColumn("fenced", fenced_json("reply"))


def extract_bracket_json(replies: DataFrame) -> DataFrame:
    """``candidate``: method 2's cut of the reply."""
    return replies.withColumn("candidate", bracket_candidate("reply"))


def parse_reply(replies: DataFrame) -> DataFrame:
    """Decode by method 1, falling back to method 2.

    Adds ``method`` (1, 2 or NULL), ``decoded`` (the strict JSON text used),
    ``json_type`` and ``n_items`` (array length, else NULL). JSON ``null``
    counts as nothing decoded. The no-data phrase is not looked at here.
    """
    df = extract_bracket_json(extract_fenced_json(replies))
    fenced_ok = json_valid("fenced") & (json_root_kind("fenced") != "null")
    cand_ok = json_valid("candidate") & (json_root_kind("candidate") != "null")
    df = df.withColumn("_f_ok", F.coalesce(fenced_ok, F.lit(False))).withColumn(
        "_c_ok", F.coalesce(cand_ok, F.lit(False))
    )
    df = df.withColumn(
        "method", F.when(F.col("_f_ok"), F.lit(1)).when(F.col("_c_ok"), F.lit(2)).cast("int")
    ).withColumn(
        "decoded", F.when(F.col("_f_ok"), F.col("fenced")).when(F.col("_c_ok"), F.col("candidate"))
    )
    df = df.withColumn("json_type", json_root_kind("decoded")).withColumn(
        "n_items",
        F.when(F.col("json_type") == "array", F.json_array_length("decoded")).cast("int"),
    )
    return df.drop("_f_ok", "_c_ok", "fenced", "candidate")


def classify_outcome(final_replies: DataFrame, sentinel: str = NO_DATA_PHRASE) -> DataFrame:
    """One ``status`` per dialog with a final-reply row, and the ``method`` for
    statuses that decoded something (not_array, empty_array, ok)."""
    parsed = parse_reply(final_replies)
    status = (
        F.when(F.col("reply").isNull(), F.lit("call_error"))
        .when(F.col("reply").contains(sentinel), F.lit("no_data"))
        .when(F.col("method").isNull(), F.lit("unparseable"))
        .when(F.col("json_type") != "array", F.lit("not_array"))
        .when(F.col("n_items") == 0, F.lit("empty_array"))
        .otherwise(F.lit("ok"))
    )
    parsed = parsed.withColumn("status", status)
    return parsed.withColumn(
        "method",
        F.when(F.col("status").isin("not_array", "empty_array", "ok"), F.col("method")).cast("int"),
    )


def explode_records(outcomes: DataFrame, keys: tuple[str, ...] = ("dialog_id",)) -> DataFrame:
    """One row per element of each ``ok`` dialog's decoded array, repeats kept.
    ``keys`` are kept; with several runs in ``outcomes`` they name the run too.

    Adds ``pos`` (0-based), ``kind`` (object, array, string, number, boolean
    or null), ``n_keys`` (distinct keys of an object, else NULL), ``element``
    (the element as a variant) and ``element_json`` (its JSON text, strings
    unquoted, numbers as written).
    """
    allow_repeated_keys(outcomes.sparkSession)
    ok = outcomes.where(F.col("status") == "ok")
    zipped = F.arrays_zip(
        F.from_json("decoded", "array<variant>").alias("v"),
        F.from_json(quote_numbers("decoded"), "array<string>").alias("j"),
    )
    rows = ok.select(*keys, F.posexplode(zipped).alias("pos", "e"))
    rows = rows.select(
        *keys,
        F.col("pos").cast("int").alias("pos"),
        F.col("e.v").alias("element"),
        unquote_numbers("e.j").alias("element_json"),
    )
    rows = rows.withColumn("kind", variant_kind("element"))
    return rows.withColumn(
        "n_keys",
        F.when(F.col("kind") == "object", F.size(F.json_object_keys(F.to_json("element")))).cast("int"),
    )
