"""Banks and prices named in what people say, and in how replies spell them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.numbers import named_values
from parley.functions.text import name_key
from parley.operators.aliases import alias_lookup
from parley.operators.joins import skew_join
from parley.operators.quality import dedupe_phrases
from parley.operators.transcripts import dialog_lines
from parley.runtime import broadcast_if_small

# A percentage in a text's key: a digit, perhaps a space, the sign or the word.
PERCENTAGE = "[0-9] ?(?:%|процент)"
_LETTER = r"[\p{L}\p{N}]"


def names_price(key: Column) -> Column:
    """The key of a text holds a percentage."""
    return key.rlike(PERCENTAGE)


def has_name(key: Column, name: Column) -> Column:
    """``key`` contains ``name`` with no letter or digit directly before or
    after it. The pattern is tried only where the plain text occurs."""
    alone = F.concat(F.lit(rf"(?<!{_LETTER})\Q"), name, F.lit(rf"\E(?!{_LETTER})"))
    return F.contains(key, name) & F.regexp_like(key, alone)


def bank_entries(aliases: DataFrame) -> DataFrame:
    """One row with ``banks``: the dictionary's non-blank bank keys and official
    names, longest key first, equal lengths in code-point order. One row lets
    a text be compared with all of them in place, without copying it."""
    entries = alias_lookup(aliases).where("kind = 'bank' AND name_key != ''")
    entry = F.struct((-F.char_length("name_key")).alias("order"), F.col("name_key").alias("key"), F.col("canonical").alias("bank"))
    return entries.groupBy("kind").agg(F.array_sort(F.collect_list(entry)).alias("banks"))


def _with_banks(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    rows = rows.withColumn("kind", F.lit("bank")).join(broadcast_if_small(bank_entries(aliases)), "kind", "left")
    return rows.withColumn("banks", F.coalesce("banks", F.array())).drop("kind")


def attribute_banks(rows: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Add ``bank`` and ``known`` for the spelling in ``column``.

    A spelling in the dictionary is known and gives its official name. Any other
    counts for the longest dictionary key it contains, or for its own key.
    Each different spelling is looked at once.
    """
    rows = rows.withColumn("_key", name_key(column))
    spelled = _with_banks(rows.select("_key").where("_key IS NOT NULL").distinct(), aliases)
    first = lambda test: F.try_element_at(F.filter("banks", test), F.lit(1))["bank"]
    exact = first(lambda b: b["key"] == F.col("_key"))
    within = first(lambda b: F.contains(F.col("_key"), b["key"]))
    spelled = spelled.select("_key", F.coalesce(exact, within, "_key").alias("bank"), exact.isNotNull().alias("known"))
    return rows.join(spelled, "_key", "left").drop("_key")


def spoken_phrases(phrases: DataFrame, dialog_ids: DataFrame) -> DataFrame:
    """The phrases of the given dialogs that have a text and a speaker, each
    phrase id once."""
    spoken = phrases.where("text IS NOT NULL AND speakertype IS NOT NULL")
    ids = dialog_ids.select(F.col("dialog_id").alias("dialog_entityid")).distinct()
    return dedupe_phrases(skew_join(spoken, ids, "dialog_entityid", "left_semi"))


def quoted_banks(phrases: DataFrame, aliases: DataFrame) -> DataFrame:
    """``dialog_id, object_id, bank`` for each official bank name that a phrase
    mentions together with a percentage."""
    priced = phrases.select(F.col("dialog_entityid").alias("dialog_id"), "object_id", name_key("text").alias("key"))
    priced = _with_banks(priced.where(names_price(F.col("key"))), aliases)
    found = F.filter("banks", lambda b: has_name(F.col("key"), b["key"]))
    return priced.select("dialog_id", "object_id", F.explode(F.array_distinct(F.transform(found, lambda b: b["bank"]))).alias("bank"))


def unreported_quotes(outcomes: DataFrame, phrases: DataFrame, records: DataFrame, aliases: DataFrame, home_bank: str) -> DataFrame:
    """Competitors quoted in a dialog of which its reply has no record, accepted
    or refused, with the outcome that lost them and the phrases quoting them.

    ``outcomes`` has one status for each dialog to look at, ``records`` is the
    result of ``conform_records`` with ``raw_bank``.
    """
    quotes = quoted_banks(spoken_phrases(phrases, outcomes), aliases).where(F.col("bank") != home_bank)
    reported = attribute_banks(records.where("raw_bank IS NOT NULL").select("dialog_id", "raw_bank"), "raw_bank", aliases)
    lost = quotes.groupBy("dialog_id", "bank").agg(F.count(F.lit(1)).alias("n_phrases"))
    lost = lost.join(reported.select("dialog_id", "bank").distinct(), ["dialog_id", "bank"], "left_anti")
    return lost.join(outcomes, "dialog_id").select("dialog_id", F.col("bank").alias("competitor_bank"), "status", "n_phrases")


def offer_evidence(accepted: DataFrame, phrases: DataFrame, aliases: DataFrame) -> DataFrame:
    """The phrase behind each accepted offer: one that names the bank, by any
    spelling of the dictionary, and the commission or two figures around it.

    ``n_phrases`` counts such phrases; ``phrase_id`` and ``quote`` are of the one
    said first. Phrases meet offers by dialog and value, so a long dialog is not
    compared with each of its offers.
    """
    offers = accepted.select("dialog_id", "pos", "competitor_bank", "transfer_commission")
    spoken = spoken_phrases(phrases, offers).select(
        F.col("dialog_entityid").alias("dialog_id"), "object_id", "startedat", "text", name_key("text").alias("key"))
    valued = spoken.withColumn("transfer_commission", F.explode(named_values("key")))
    spellings = alias_lookup(aliases).where("kind = 'bank' AND name_key != ''").groupBy(F.col("canonical").alias("competitor_bank"))
    spellings = spellings.agg(F.collect_list("name_key").alias("names"))
    named = offers.join(broadcast_if_small(spellings), "competitor_bank", "left")
    own = F.filter(F.array(name_key("competitor_bank")), lambda n: n != "")
    named = named.withColumn("names", F.concat(own, F.coalesce("names", F.array().cast("array<string>"))))
    found = valued.join(named, ["dialog_id", "transfer_commission"]).where(F.exists("names", lambda n: has_name(F.col("key"), n)))
    first = F.min(F.struct(F.col("startedat").isNull(), "startedat", "object_id", "text")).alias("first")
    found = found.groupBy("dialog_id", "pos").agg(F.count(F.lit(1)).alias("n_phrases"), first)
    return offers.join(found, ["dialog_id", "pos"], "left").select(
        *offers.columns, F.coalesce("n_phrases", F.lit(0)).alias("n_phrases"),
        F.col("first.object_id").alias("phrase_id"), F.col("first.text").alias("quote"))


def bank_name_drift(records: DataFrame, starts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per bank and week of the dialogs: offers and the share of those whose
    spelling of the bank the dictionary does not know.

    ``records`` holds ``dialog_id`` and ``raw_bank`` of all offers that name a
    bank, ``starts`` one ``startedat`` for each dialog.
    """
    offers = attribute_banks(records, "raw_bank", aliases).join(starts.where("startedat IS NOT NULL"), "dialog_id")
    weeks = offers.groupBy("bank", F.date_trunc("week", "startedat").cast("date").alias("week_start"))
    counts = weeks.agg(F.count(F.lit(1)).alias("n_offers"), F.count_if(~F.col("known")).alias("n_unknown"))
    return counts.withColumn("unknown_share", F.col("n_unknown") / F.col("n_offers"))


def quote_context(phrases: DataFrame, dialog_ids: DataFrame, around: int = 3) -> DataFrame:
    """The stretches of each dialog around phrases that name a percentage.

    A stretch reaches ``around`` phrases before and after; stretches that meet
    are one. ``first_phrase`` and ``last_phrase`` count the dialog's phrases in
    transcript order, ``n_quotes`` those naming a percentage.
    """
    lines = dialog_lines(spoken_phrases(phrases, dialog_ids))
    at = F.transform("lines", lambda line, i: F.when(names_price(name_key(line)), i + 1))
    quotes = lines.withColumn("quotes", F.filter(at, lambda i: i.isNotNull())).where("size(quotes) > 0")

    def add(found: Column, i: Column) -> Column:
        last = F.try_element_at(found, F.lit(-1))
        low, high = F.greatest(i - around, F.lit(1)), F.least(i + around, F.size("lines"))
        joined = F.struct(last["first"].alias("first"), high.alias("last"), (last["n"] + 1).alias("n"))
        alone = F.struct(low.alias("first"), high.alias("last"), F.lit(1).alias("n"))
        return F.when(last["last"] >= low - 1, F.array_append(F.slice(found, F.lit(1), F.size(found) - 1), joined)).otherwise(
            F.array_append(found, alone))

    empty = F.array().cast("array<struct<first: int, last: int, n: int>>")
    parts = quotes.select("dialog_id", "lines", F.explode(F.aggregate("quotes", empty, add)).alias("part"))
    text = F.array_join(F.slice("lines", F.col("part.first"), F.col("part.last") - F.col("part.first") + 1), "\n")
    return parts.select(
        "dialog_id", F.col("part.first").alias("first_phrase"), F.col("part.last").alias("last_phrase"),
        F.col("part.n").alias("n_quotes"), text.alias("context_text"))
