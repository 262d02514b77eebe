"""Named queries over a folder of source tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a lazy DataFrame. Run settings
(business line, as-of time, run date, home bank and country) are those of
``parley.settings.default_run()``: the daily run of 2026-01-11.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import ntz
from parley.operators import aliases as al
from parley.operators import inference as inf
from parley.operators import mentions
from parley.operators import offers as of
from parley.operators import quality as qa
from parley.operators import reports as rep
from parley.operators import replies as rp
from parley.operators import transcripts as tr
from parley.operators.ordering import in_ranked_order
from parley.operators import masking, price_lists, suggestions
from parley.operators.parts import transcript_parts as cut_transcripts
from parley.plans import backfill, incremental, pricing, ranking
from parley.runtime import materialize
from parley.settings import default_run
from parley.sources import extract_sql
from parley.sources.sinks import merge_replacing_dialogs
from parley.sources.tables import load

RUN = default_run()


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load(spark, tables_dir, name)


def _selected(spark, tables_dir, lookback="calendar") -> DataFrame:
    return tr.select_dialogs(_t(spark, tables_dir, "dialogs"), RUN.split, RUN.as_of, RUN.days, lookback)


# ------------------------------------------------------------ scans, filters


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrase table as stored, checked against its declared schema."""
    return _t(spark, tables_dir, "phrases")


def filter_split(spark, tables_dir):
    return tr.filter_split(_t(spark, tables_dir, "dialogs"), RUN.split)


def filter_calendar_days(spark, tables_dir):
    return tr.filter_calendar_days(_t(spark, tables_dir, "dialogs"), RUN.as_of, RUN.days)


def filter_rolling_days(spark, tables_dir):
    return tr.filter_rolling_days(_t(spark, tables_dir, "dialogs"), RUN.as_of, RUN.days)


def filter_text_present(spark, tables_dir):
    return tr.filter_text_present(_t(spark, tables_dir, "phrases"))


def project_phrases(spark, tables_dir):
    return tr.project_phrases(_t(spark, tables_dir, "phrases"))


def speaker_line(spark, tables_dir):
    return tr.speaker_line(_t(spark, tables_dir, "phrases"))


# --------------------------------------------------------------- transcripts


def join_keep_empty(spark, tables_dir):
    return tr.join_keep_empty(_selected(spark, tables_dir), _t(spark, tables_dir, "phrases"))


def join_drop_empty(spark, tables_dir):
    return tr.join_drop_empty(_selected(spark, tables_dir, "rolling"), _t(spark, tables_dir, "phrases"))


def number_phrases(spark, tables_dir):
    return tr.number_phrases(join_keep_empty(spark, tables_dir))


def collect_ordered(spark, tables_dir):
    return tr.collect_ordered(_selected(spark, tables_dir), _t(spark, tables_dir, "phrases"))


def recent_transcripts_calendar(spark, tables_dir):
    return tr.recent_transcripts(
        _t(spark, tables_dir, "dialogs"), _t(spark, tables_dir, "phrases"),
        RUN.split, RUN.as_of, RUN.days, "calendar", keep_empty=True,
    )


def recent_transcripts_rolling(spark, tables_dir):
    """The second job's extraction, checked as that job does: the result is
    materialised, a missing one is an error and an empty one a warning."""
    return qa.checked(tr.recent_transcripts(
        _t(spark, tables_dir, "dialogs"), _t(spark, tables_dir, "phrases"),
        RUN.split, RUN.as_of, RUN.days, "rolling", keep_empty=False,
    ), "transcripts")


def assemble_transcripts(spark, tables_dir):
    return tr.assemble_transcripts(_t(spark, tables_dir, "dialogs"), _t(spark, tables_dir, "phrases"), RUN.split)


def transcript_parts(spark, tables_dir):
    """The run's transcripts in parts of at most 4,000 characters."""
    return cut_transcripts(recent_transcripts_calendar(spark, tables_dir), limit=4000)


def sort_dialogs(spark, tables_dir):
    ids = tr.dialog_multiplicity(_selected(spark, tables_dir))
    ranked = in_ranked_order(recent_transcripts_calendar(spark, tables_dir), "dialog_id", keys=ids)
    return ranked.select("dialog_id", "rank", "full_dialog_text")


# ------------------------------------------------------------------- replies


def _calls(spark, tables_dir):
    return _t(spark, tables_dir, "model_calls")


def read_chat_response(spark, tables_dir):
    return rp.read_chat_response(_calls(spark, tables_dir)).select(
        "call_id", "dialog_id", "ok", "reply", "error"
    )


def select_final_reply(spark, tables_dir):
    return rp.select_final_reply(_calls(spark, tables_dir), RUN.run_date, RUN.max_attempts)


def _replied(spark, tables_dir):
    return select_final_reply(spark, tables_dir).where(F.col("reply").isNotNull())


def flag_no_data(spark, tables_dir):
    return rp.flag_no_data(_replied(spark, tables_dir)).select("dialog_id", "has_sentinel")


def extract_fenced_json(spark, tables_dir):
    return rp.extract_fenced_json(_replied(spark, tables_dir)).select("dialog_id", "fenced")


def extract_bracket_json(spark, tables_dir):
    return rp.extract_bracket_json(_replied(spark, tables_dir)).select("dialog_id", "candidate")


def parse_reply(spark, tables_dir):
    return rp.parse_reply(_replied(spark, tables_dir)).select("dialog_id", "method", "json_type", "n_items")


def _classified(spark, tables_dir):
    return rp.classify_outcome(select_final_reply(spark, tables_dir))


def classify_outcome(spark, tables_dir):
    return _classified(spark, tables_dir).select("dialog_id", "status", "method")


def _records(spark, tables_dir):
    # Decoded replies are materialised once; every record query reads them.
    return rp.explode_records(materialize(_classified(spark, tables_dir)))


def explode_records(spark, tables_dir):
    return _records(spark, tables_dir).select("dialog_id", "pos", "kind", "n_keys")


# -------------------------------------------------------------------- offers


def _aliases(spark, tables_dir):
    return _t(spark, tables_dir, "aliases")


def conform_records(spark, tables_dir):
    c = of.conform_records(_records(spark, tables_dir), _aliases(spark, tables_dir), RUN.home_bank, RUN.home_country)
    return c.select(
        "dialog_id", "pos", "accepted", "reject_reason", "transfer_country", "transfer_commission",
        "competitor_bank", "fx_control_cost", "transfer_currency", "exchange_rate", "id_mismatch",
    )


def attach_dialog_id(spark, tables_dir):
    return of.attach_dialog_id(_records(spark, tables_dir))


def parse_commission(spark, tables_dir):
    return of.parse_commission(_records(spark, tables_dir))


def canonicalize_names(spark, tables_dir):
    return of.canonical_names(_records(spark, tables_dir), _aliases(spark, tables_dir))


def normalize_fx_cost(spark, tables_dir):
    return of.normalize_fx_cost(_records(spark, tables_dir))


def default_optionals(spark, tables_dir):
    return of.default_optionals(_records(spark, tables_dir), _aliases(spark, tables_dir))


def require_core_fields(spark, tables_dir):
    return of.require_core_fields(_records(spark, tables_dir))


def exclude_offers(spark, tables_dir):
    return of.exclude_offers(_records(spark, tables_dir), _aliases(spark, tables_dir), RUN.home_bank, RUN.home_country)


def unknown_names(spark, tables_dir):
    recs = of.offer_fields(_records(spark, tables_dir).where(F.col("kind") == "object"))
    names = recs.select(*[of.value_text(c).alias(c) for c in al.NAME_KINDS])
    return al.unknown_names(names, _aliases(spark, tables_dir))


def resolve_alias_chains(spark, tables_dir):
    return al.resolve_alias_chains(_aliases(spark, tables_dir))


def suggest_aliases(spark, tables_dir):
    """An official name for each spelling the dictionary does not know."""
    return suggestions.suggest_aliases(unknown_names(spark, tables_dir), resolve_alias_chains(spark, tables_dir))


# ------------------------------------------------------------ flagship job


def pricing_run(spark, tables_dir, keep_records: bool = False) -> pricing.PricingResult:
    """The flagship run over the logged replies. Each query below reads one
    output, so conformed records are not materialised unless asked."""
    return pricing.run_from_log(
        _t(spark, tables_dir, "dialogs"), _t(spark, tables_dir, "phrases"),
        _calls(spark, tables_dir), _aliases(spark, tables_dir), RUN, keep_records,
    )


def pricing_mart_from_replies(spark, tables_dir):
    return pricing_run(spark, tables_dir).mart


def dialog_outcomes(spark, tables_dir):
    return pricing_run(spark, tables_dir).outcomes


def mart_rejects(spark, tables_dir):
    return pricing_run(spark, tables_dir).rejects


def stage_check(spark, tables_dir):
    """Row and column counts of every stage of the flagship run; empty stages
    are logged as warnings."""
    report = materialize(qa.stage_check(pricing_run(spark, tables_dir, keep_records=True).stages()))
    qa.warn_empty_stages(report)
    return report


def count_offers(spark, tables_dir):
    return qa.count_offers(pricing_mart_from_replies(spark, tables_dir))


def outcome_counts(spark, tables_dir):
    return rep.outcome_counts(dialog_outcomes(spark, tables_dir))


def rejects_by_reason(spark, tables_dir):
    return rep.rejects_by_reason(mart_rejects(spark, tables_dir))


def resume_stopped_run(spark, tables_dir):
    """Selected dialogs of the run that still need a model call."""
    ids = tr.dialog_multiplicity(_selected(spark, tables_dir)).select("dialog_id")
    return pricing.pending_dialogs(ids, _calls(spark, tables_dir), RUN)


def run_change_report(spark, tables_dir):
    ids = tr.dialog_multiplicity(_selected(spark, tables_dir)).select("dialog_id")
    return rep.run_change_report(_t(spark, tables_dir, "price_mart"), pricing_mart_from_replies(spark, tables_dir), ids)


def grounding_check(spark, tables_dir):
    """Accepted offers checked against their dialogs' transcripts; only the
    dialogs that have accepted offers are assembled."""
    c = of.conform_records(_records(spark, tables_dir), _aliases(spark, tables_dir), RUN.home_bank, RUN.home_country)
    accepted = materialize(c.where(F.col("accepted")))
    wanted = accepted.select("dialog_id").distinct()
    transcripts = tr.assemble_transcripts(_t(spark, tables_dir, "dialogs"), _t(spark, tables_dir, "phrases"),
                                          RUN.split, only=wanted)
    return rep.grounding_check(accepted, transcripts, _aliases(spark, tables_dir))


def backfill_transcripts(spark, tables_dir):
    """Transcripts each recorded daily run saw, from the rows loaded by then."""
    return pricing.backfill_transcripts(_t(spark, tables_dir, "dialogs"), _t(spark, tables_dir, "phrases"), RUN)


def plan_incremental_run(spark, tables_dir):
    """Which dialogs of the run need a model call and which keep their last reply."""
    return incremental.plan_incremental_run(
        _t(spark, tables_dir, "dialogs"), _t(spark, tables_dir, "phrases"), _calls(spark, tables_dir), RUN)


def rank_dialogs_for_calls(spark, tables_dir):
    """The dialogs of the last two days, likeliest to hold offers first."""
    return ranking.rank_dialogs_for_calls(
        _t(spark, tables_dir, "dialogs"), _t(spark, tables_dir, "phrases"), _calls(spark, tables_dir),
        _aliases(spark, tables_dir), RUN)


def unreported_quotes(spark, tables_dir):
    """Competitors' prices quoted in a dialog that its reply never reported."""
    result = pricing_run(spark, tables_dir, keep_records=True)
    return mentions.unreported_quotes(
        materialize(result.outcomes.select("dialog_id", "status")), _t(spark, tables_dir, "phrases"), result.conformed,
        _aliases(spark, tables_dir), RUN.home_bank)


def bank_name_drift(spark, tables_dir):
    """How often replies of all runs spell a bank in an unlisted way, by week."""
    aliases = _aliases(spark, tables_dir)
    records = backfill.records_by_run(backfill.classified_by_run(_calls(spark, tables_dir)), aliases, RUN)
    named = materialize(records.where(al.present_name("raw_bank")).select("dialog_id", "raw_bank"))
    starts = latest_dialog_version(spark, tables_dir).select(F.col("object_id").alias("dialog_id"), "startedat")
    return mentions.bank_name_drift(named, starts, aliases)


def quote_context(spark, tables_dir):
    """The phrases around quoted prices in the run's dialogs."""
    selected = _selected(spark, tables_dir).select(F.col("object_id").alias("dialog_id"))
    return mentions.quote_context(_t(spark, tables_dir, "phrases"), selected)


def mask_personal_data(spark, tables_dir):
    """The run's transcripts without card, contract and account numbers."""
    masked = masking.mask_numbers(recent_transcripts_calendar(spark, tables_dir))
    return masked.select("dialog_id", "n_cards", "n_numbers", F.col("full_dialog_text").alias("masked_text"))


def offer_evidence(spark, tables_dir):
    """The phrase that each accepted offer comes from."""
    records = materialize(conform_records(spark, tables_dir).where("accepted"))
    return mentions.offer_evidence(records, _t(spark, tables_dir, "phrases"), _aliases(spark, tables_dir))


def price_history(spark, tables_dir):
    return price_lists.price_history(_t(spark, tables_dir, "price_mart"), _t(spark, tables_dir, "dialogs"))


def price_list_changes(spark, tables_dir):
    """What the run's offers change on the current price list."""
    mart = _t(spark, tables_dir, "price_mart")
    offers = pricing_mart_from_replies(spark, tables_dir).withColumn("loaded_at", ntz(RUN.as_of))
    ids = tr.dialog_multiplicity(_selected(spark, tables_dir)).select("dialog_id")
    merged = materialize(merge_replacing_dialogs(mart, offers, ids))
    return price_lists.price_list_changes(mart, merged, _t(spark, tables_dir, "dialogs"))


def reply_stability(spark, tables_dir):
    """How far successive runs agree on the offers of a dialog."""
    classified = backfill.classified_by_run(_calls(spark, tables_dir), RUN.max_attempts)
    offers = backfill.records_by_run(classified, _aliases(spark, tables_dir), RUN).where("accepted")
    answered = classified.where(F.col("status").isin(*incremental.ANSWERED)).select("run_date", "dialog_id")
    texts = backfill_transcripts(spark, tables_dir).select("run_date", "dialog_id", F.sha2("full_dialog_text", 256).alias("digest"))
    return price_lists.reply_stability(answered, texts, offers)


# ----------------------------------------------------------- quality, reports


def latest_dialog_version(spark, tables_dir):
    return qa.latest_dialog_version(_t(spark, tables_dir, "dialogs"))


def dedupe_phrases(spark, tables_dir):
    return qa.dedupe_phrases(_t(spark, tables_dir, "phrases"))


def quarantine_dialogs(spark, tables_dir):
    return qa.quarantine_dialogs(_t(spark, tables_dir, "dialogs"), _t(spark, tables_dir, "splits"))[0]


def quarantine_phrases(spark, tables_dir):
    return qa.quarantine_phrases(_t(spark, tables_dir, "phrases"), _t(spark, tables_dir, "dialogs"))[0]


def late_phrases(spark, tables_dir):
    return qa.late_phrases(_t(spark, tables_dir, "phrases"))


def transcript_length_profile(spark, tables_dir):
    return qa.transcript_length_profile(_t(spark, tables_dir, "phrases"))


def competitor_price_summary(spark, tables_dir):
    return rep.competitor_price_summary(_t(spark, tables_dir, "price_mart"))


def latest_offer_per_bank_country(spark, tables_dir):
    return rep.latest_offer_per_bank_country(_t(spark, tables_dir, "price_mart"), _t(spark, tables_dir, "dialogs"))


def weekly_price_trend(spark, tables_dir):
    return rep.weekly_price_trend(_t(spark, tables_dir, "price_mart"), _t(spark, tables_dir, "dialogs"))


def approx_commission_quantiles(spark, tables_dir):
    return rep.approx_commission_quantiles(_t(spark, tables_dir, "price_mart"))


def approx_distinct_clients_per_bank(spark, tables_dir):
    return rep.approx_distinct_clients_per_bank(_t(spark, tables_dir, "price_mart"), _t(spark, tables_dir, "dialogs"))


def call_error_summary(spark, tables_dir):
    return rep.call_error_summary(_calls(spark, tables_dir))


def call_usage_by_day(spark, tables_dir):
    return rep.call_usage_by_day(_calls(spark, tables_dir))


def custom_sql_extract(spark, tables_dir):
    """The built-in extraction SQL over the dialog and phrase tables, with the
    business line and rolling cut-off bound as parameters."""
    _t(spark, tables_dir, "dialogs").createOrReplaceTempView("dialogs")
    _t(spark, tables_dir, "phrases").createOrReplaceTempView("phrases")
    cutoff = tr.rolling_cutoff(RUN.as_of, RUN.days).strftime("%Y-%m-%d %H:%M:%S")
    return extract_sql.custom_sql_extract(spark, None, {"split": RUN.split, "cutoff": cutoff}, run=True)


def render_prompt(spark, tables_dir):
    return inf.render_prompt(recent_transcripts_calendar(spark, tables_dir))


def build_chat_request(spark, tables_dir):
    req = inf.build_chat_request(render_prompt(spark, tables_dir), RUN.model, RUN.temperature, RUN.n)
    return req.select(
        "dialog_id", "model", "n", "temperature",
        F.size("messages").cast("int").alias("n_messages"),
        F.col("messages")[0]["role"].alias("role"),
        F.col("messages")[0]["content"].alias("content"),
    )


def outcomes_by_run(spark, tables_dir):
    return rep.outcomes_by_run(_calls(spark, tables_dir))


def price_spread_by_country(spark, tables_dir):
    return rep.price_spread_by_country(_t(spark, tables_dir, "price_mart"))


def call_latency_profile(spark, tables_dir):
    return rep.call_latency_profile(_calls(spark, tables_dir))


def daily_prompt_volume(spark, tables_dir):
    return rep.daily_prompt_volume(_t(spark, tables_dir, "dialogs"), _t(spark, tables_dir, "phrases"))
