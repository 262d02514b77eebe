"""Reports on the pricing mart, the model-call log and the run's outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.json import allow_repeated_keys, chat_reply, json_long_at
from parley.functions.text import name_key, text_key
from parley.operators.quality import latest_dialog_version
from parley.operators.replies import classify_outcome, is_success, select_final_reply
from parley.runtime import broadcast_if_small

OFFER_FIELDS = (
    "transfer_country",
    "transfer_commission",
    "competitor_bank",
    "fx_control_cost",
    "transfer_currency",
    "exchange_rate",
)


def distinct_offers(mart: DataFrame) -> DataFrame:
    """Mart rows without load time, de-duplicated: an offer written by several
    runs, or twice in one reply, counts once."""
    return mart.select("dialog_id", *OFFER_FIELDS).dropDuplicates()


def competitor_price_summary(mart: DataFrame) -> DataFrame:
    """Per competitor and destination: offers, dialogs and the lowest, highest
    and mean commission over distinct offers."""
    return distinct_offers(mart).groupBy("competitor_bank", "transfer_country").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_distinct("dialog_id").alias("n_dialogs"),
        F.min("transfer_commission").alias("min_commission"),
        F.max("transfer_commission").alias("max_commission"),
        F.avg("transfer_commission").alias("avg_commission"),
    )


def _dialog_facts(dialogs: DataFrame, *cols: str) -> DataFrame:
    return latest_dialog_version(dialogs).select(F.col("object_id").alias("dialog_id"), *cols)


def latest_offer_per_bank_country(mart: DataFrame, dialogs: DataFrame) -> DataFrame:
    """The current price list: per competitor and destination, the offer from
    the most recently started dialog (ties: larger dialog id, later load,
    lower commission)."""
    starts = _dialog_facts(dialogs, "startedat").where(F.col("startedat").isNotNull())
    rows = mart.join(starts, "dialog_id")
    best = F.max(
        F.struct(
            "startedat",
            "dialog_id",
            "loaded_at",
            (-F.col("transfer_commission")).alias("neg"),
            "transfer_commission",
        )
    )
    out = rows.groupBy("competitor_bank", "transfer_country").agg(best.alias("b"))
    return out.select(
        "competitor_bank",
        "transfer_country",
        F.col("b.dialog_id").alias("dialog_id"),
        F.col("b.startedat").alias("startedat"),
        F.col("b.transfer_commission").alias("transfer_commission"),
    )


def weekly_price_trend(mart: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Mean commission per destination and ISO week (Monday) of the dialogs."""
    starts = _dialog_facts(dialogs, "startedat").where(F.col("startedat").isNotNull())
    rows = distinct_offers(mart).join(starts, "dialog_id")
    rows = rows.withColumn("week_start", F.date_trunc("week", F.col("startedat")).cast("date"))
    return rows.groupBy("week_start", "transfer_country").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_distinct("dialog_id").alias("n_dialogs"),
        F.avg("transfer_commission").alias("avg_commission"),
    )


def approx_commission_quantiles(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of commission per destination.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so no group is gathered whole; its rank error is
    about 1/``accuracy``.
    """
    q = F.percentile_approx("transfer_commission", [0.5, 0.9], accuracy)
    return mart.groupBy("transfer_country").agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q")
    ).select("transfer_country", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_clients_per_bank(mart: DataFrame, dialogs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct clients who quoted each competitor.

    A HyperLogLog++ sketch per bank, merged across partitions; ``rsd`` 0.01
    puts the 5% tolerance at five standard errors.
    """
    clients = _dialog_facts(dialogs, "client_id")
    rows = mart.join(clients, "dialog_id")
    return rows.groupBy("competitor_bank").agg(
        F.count(F.lit(1)).alias("exact_offers"),
        F.approx_count_distinct("client_id", rsd).cast("long").alias("approx_clients"),
    )


def _single_calls(calls: DataFrame) -> DataFrame:
    """Calls without repeated rows; a hash stands for the body, so that
    bodies are not shuffled to be compared."""
    return calls.withColumn("body", F.xxhash64("body")).distinct()


def call_error_summary(calls: DataFrame) -> DataFrame:
    """Failed calls (no status, or outside 2xx) per run and status."""
    c = _single_calls(calls).where(F.col("status").isNull() | ~is_success())
    return c.groupBy("run_date", "status").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_distinct("dialog_id").alias("n_dialogs"),
        F.max("attempt").cast("int").alias("max_attempt"),
    )


def call_usage_by_day(calls: DataFrame) -> DataFrame:
    """Per run: calls, distinct dialogs, answered calls and tokens spent (the
    body's usage.total_tokens when it is a JSON integer). Bodies are read during
    the scan; repeated calls are told apart by what is left of them."""
    allow_repeated_keys(calls.sparkSession)
    answered = F.coalesce(is_success() & chat_reply("body").isNotNull(), F.lit(False))
    tokens = F.when(F.col("ok"), F.coalesce(json_long_at("body", "$.usage.total_tokens"), F.lit(0))).otherwise(0)
    r = _single_calls(calls.withColumn("ok", answered).withColumn("tokens", tokens))
    return r.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_distinct("dialog_id").alias("n_dialogs"),
        F.count_if("ok").alias("n_ok"),
        F.sum("tokens").cast("long").alias("total_tokens"),
    )


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("n_dialogs"))


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("dialog_id").alias("n_dialogs"),
    )


def _offer_key() -> F.Column:
    return F.to_json(F.struct(*OFFER_FIELDS))


def run_change_report(old_mart: DataFrame, new_offers: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Per selected dialog present in either mart: old and new row counts and
    whether the sets of distinct offers are equal."""
    old = old_mart.join(selected_ids, "dialog_id", "left_semi")
    new = new_offers.join(selected_ids, "dialog_id", "left_semi")
    counts = (
        old.groupBy("dialog_id").agg(F.count(F.lit(1)).alias("n_old"))
        .join(new.groupBy("dialog_id").agg(F.count(F.lit(1)).alias("n_new")), "dialog_id", "full")
    )
    o = old.select("dialog_id", _offer_key().alias("k")).distinct().withColumn("o", F.lit(True))
    n = new.select("dialog_id", _offer_key().alias("k")).distinct().withColumn("n", F.lit(True))
    diff = o.join(n, ["dialog_id", "k"], "full").groupBy("dialog_id").agg(
        F.count_if(F.col("o").isNull() | F.col("n").isNull()).alias("_diff")
    )
    return counts.join(diff, "dialog_id", "left").select(
        "dialog_id",
        F.coalesce(F.col("n_old"), F.lit(0)).cast("long").alias("n_old"),
        F.coalesce(F.col("n_new"), F.lit(0)).cast("long").alias("n_new"),
        (F.coalesce(F.col("_diff"), F.lit(0)) == 0).alias("same"),
    )


def grounding_check(accepted: DataFrame, transcripts: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each accepted record: is any spelling of its bank, and of its
    country, found in its dialog's transcript?

    Spellings are the dictionary entries whose canonical equals the record's
    name; spellings and transcript are compared as keys (lower case, runs of
    white space as one space). The dictionary is reduced to one array of
    spellings per name, so records are joined with it and tested in place,
    without copying a transcript. A dialog without a transcript counts as
    ``''``.
    """
    spellings = aliases.groupBy("kind", "canonical").agg(F.collect_set(name_key("alias")).alias("_keys"))

    def spelled(kind: str, name: str) -> DataFrame:
        found = spellings.where(F.col("kind") == kind)
        return broadcast_if_small(found.select(F.col("canonical").alias(name), F.col("_keys").alias(f"_{kind}")))

    def mentioned(keys: str) -> Column:
        return F.coalesce(F.exists(keys, lambda k: F.contains(F.col("_text"), k)), F.lit(False))

    texts = transcripts.select("dialog_id", text_key("full_dialog_text").alias("_text"))
    records = accepted.select("dialog_id", "pos", "competitor_bank", "transfer_country")
    records = records.join(spelled("bank", "competitor_bank"), "competitor_bank", "left")
    records = records.join(spelled("country", "transfer_country"), "transfer_country", "left")
    records = records.join(texts, "dialog_id", "left").withColumn("_text", F.coalesce("_text", F.lit("")))
    return records.select(
        "dialog_id",
        "pos",
        "competitor_bank",
        mentioned("_bank").alias("bank_mentioned"),
        mentioned("_country").alias("country_mentioned"),
    )


def outcomes_by_run(calls: DataFrame) -> DataFrame:
    """Per daily run: dialogs per outcome and recovery method.

    Tracks how well the model follows the prompt from run to run: a growing
    share of method 2 (unfenced arrays) or of unparseable replies calls for
    a prompt change.
    """
    classified = classify_outcome(select_final_reply(calls, by_run=True))
    return classified.groupBy("run_date", "status", "method").agg(F.count(F.lit(1)).alias("n_dialogs"))


def price_spread_by_country(mart: DataFrame) -> DataFrame:
    """Per destination: competitors quoted, the cheapest and the dearest
    commission and their spread, over distinct offers."""
    offers = distinct_offers(mart)
    per_bank = offers.groupBy("transfer_country", "competitor_bank").agg(
        F.min("transfer_commission").alias("_low"), F.max("transfer_commission").alias("_high")
    )
    cheapest = F.min(F.struct(F.col("_low"), F.col("competitor_bank")))
    return per_bank.groupBy("transfer_country").agg(
        F.count(F.lit(1)).alias("n_banks"),
        F.min("_low").alias("min_commission"),
        F.max("_high").alias("max_commission"),
        cheapest.getField("competitor_bank").alias("cheapest_bank"),
    ).withColumn("spread", F.col("max_commission") - F.col("min_commission"))


def call_latency_profile(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per run and HTTP status (NULL: no answer): calls, mean and approximate
    median and 95th percentile of latency, to set timeouts and rate limits."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return _single_calls(calls).groupBy("run_date", "status").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        q.alias("_q"),
    ).select("run_date", "status", "n_calls", "avg_latency_ms",
             F.col("_q")[0].alias("p50_latency_ms"), F.col("_q")[1].alias("p95_latency_ms"))


def daily_prompt_volume(dialogs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per business line and day of dialog start: dialogs, phrases and
    characters of phrase text, to size the model calls of a run.

    Phrases are reduced to one row per dialog first (copies removed on the
    phrase id, texts reduced to their lengths, totals aggregated map-side),
    then joined with each dialog's latest header; dialogs without phrases
    count with zero phrases.
    """
    per_phrase = phrases.groupBy("dialog_entityid", "object_id").agg(
        F.max(F.char_length("text")).alias("_chars")
    )
    per_dialog = per_phrase.groupBy(F.col("dialog_entityid").alias("dialog_id")).agg(
        F.count(F.lit(1)).alias("_phrases"), F.coalesce(F.sum("_chars"), F.lit(0)).alias("_chars")
    )
    heads = _dialog_facts(dialogs, "split_entityid", "startedat").where(F.col("startedat").isNotNull())
    rows = heads.join(per_dialog, "dialog_id", "left")
    return rows.groupBy("split_entityid", F.to_date("startedat").alias("day")).agg(
        F.count(F.lit(1)).alias("n_dialogs"),
        F.coalesce(F.sum("_phrases"), F.lit(0)).cast("long").alias("n_phrases"),
        F.coalesce(F.sum("_chars"), F.lit(0)).cast("long").alias("n_chars"),
    )
