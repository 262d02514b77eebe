"""How competitors' prices move over time and from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.quality import latest_dialog_version
from parley.operators.reports import latest_offer_per_bank_country

PAIR = ["competitor_bank", "transfer_country"]


def _merge_equal(prices: DataFrame, within: list[str]) -> DataFrame:
    """Join neighbours in time that have the same price."""
    in_time = Window.partitionBy(*within).orderBy("valid_from")
    moved = ~F.col("transfer_commission").eqNullSafe(F.lag("transfer_commission").over(in_time))
    first = F.row_number().over(in_time) == 1
    numbered = prices.withColumn("_stretch", (moved | first).cast("int"))
    numbered = numbered.withColumn("_stretch", F.sum("_stretch").over(in_time))
    return numbered.groupBy(*within, "_stretch", "transfer_commission").agg(
        F.min("valid_from").alias("valid_from"), F.sum("n_starts").alias("n_starts")
    ).drop("_stretch")


def price_history(mart: DataFrame, dialogs: DataFrame) -> DataFrame:
    """From when to when each competitor charged which commission per destination.

    Each start time of a dialog has one price: of several offers the one that
    ``latest_offer_per_bank_country`` would take. Equal prices that follow one
    another form one interval; the last has no end. They are joined within days
    first and across days after, so that a pair quoted all the time is shared
    out over many tasks and only its few changes meet in one.
    """
    starts = latest_dialog_version(dialogs).select(F.col("object_id").alias("dialog_id"), F.col("startedat").alias("valid_from"))
    rows = mart.join(starts.where("valid_from IS NOT NULL"), "dialog_id")
    best = F.max(F.struct("dialog_id", "loaded_at", (-F.col("transfer_commission")).alias("_low"), "transfer_commission"))
    prices = rows.groupBy(*PAIR, "valid_from").agg(best["transfer_commission"].alias("transfer_commission"))
    prices = prices.select("*", F.to_date("valid_from").alias("_day"), F.lit(1).alias("n_starts"))
    merged = _merge_equal(_merge_equal(prices, [*PAIR, "_day"]), PAIR)
    after = F.lead("valid_from").over(Window.partitionBy(*PAIR).orderBy("valid_from"))
    return merged.select(*PAIR, "valid_from", after.alias("valid_to"), "transfer_commission", "n_starts")


def price_list_changes(before: DataFrame, after: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Entries of the current price list that differ between two states of the
    mart: ``new``, ``gone``, ``raised`` or ``lowered``, with both commissions and
    the dialog behind the present entry, or behind the old one if it is gone."""

    def price_list(mart: DataFrame, name: str) -> DataFrame:
        found = latest_offer_per_bank_country(mart, dialogs)
        return found.select(*PAIR, F.col("transfer_commission").alias(f"{name}_commission"), F.col("dialog_id").alias(f"{name}_dialog"))

    both = price_list(before, "old").join(price_list(after, "new"), PAIR, "full")
    change = (
        F.when(F.col("old_dialog").isNull(), "new").when(F.col("new_dialog").isNull(), "gone")
        .when(F.col("new_commission") > F.col("old_commission"), "raised")
        .when(F.col("new_commission") < F.col("old_commission"), "lowered")
    )
    return both.select(
        *PAIR, change.alias("change"), "old_commission", "new_commission", F.coalesce("new_dialog", "old_dialog").alias("dialog_id")
    ).where("change IS NOT NULL")


def reply_stability(answered: DataFrame, texts: DataFrame, offers: DataFrame) -> DataFrame:
    """What successive runs found in the same dialog.

    ``answered`` has ``run_date, dialog_id`` of every run that answered a dialog,
    ``texts`` a ``digest`` of the transcript each run saw, ``offers`` the accepted
    records of each run. One row for each pair of successive answering runs:
    whether the text was the same, and how many different offers of bank, country
    and commission both found, only the earlier or only the later one.
    """
    keys = ["run_date", "dialog_id"]
    found = offers.groupBy(*keys).agg(F.collect_set(F.struct(*PAIR, "transfer_commission")).alias("offers"))
    runs = answered.join(texts, keys, "left").join(found, keys, "left")
    runs = runs.withColumn("offers", F.coalesce("offers", F.expr("array()")))
    before = Window.partitionBy("dialog_id").orderBy("run_date")
    earlier = {c: F.lag(c).over(before).alias(f"_{c}") for c in ("run_date", "digest", "offers")}
    pairs = runs.select("*", *earlier.values()).where("_run_date IS NOT NULL")
    count = lambda c: F.size(c).cast("long")
    return pairs.select(
        "dialog_id", F.col("_run_date").alias("earlier_run"), F.col("run_date").alias("later_run"),
        F.coalesce(F.col("digest") == F.col("_digest"), F.lit(False)).alias("same_text"),
        count(F.array_intersect("_offers", "offers")).alias("n_kept"),
        count(F.array_except("_offers", "offers")).alias("n_lost"),
        count(F.array_except("offers", "_offers")).alias("n_gained"),
    )
