"""From decoded reply elements to typed, checked pricing offers.

Each element of a decoded reply array is one candidate offer. Reading and
checking it:

- ``attach_dialog_id``: the offer belongs to the dialog whose reply held it;
  the model's echo of the id is kept as text and only flagged when it differs.
- ``parse_commission``: the commission as a number of percent; a range gives
  its arithmetic mean.
- ``canonicalize_names``: official country, bank and currency names.
- ``normalize_fx_cost``: the currency-control fee kept as text.
- ``default_optionals``: ``NONE`` for a missing fee, currency or rate label.
- ``require_core_fields``: a bank, a country and a commission are required.
- ``exclude_offers``: the home bank's own tariffs and domestic transfers go.

``conform_records`` applies them together and gives each element either the
typed mart fields or the first reason it was refused, in the order
not_object, missing_bank, missing_country, missing_commission, home_bank,
domestic. A key's value is its last occurrence; a JSON null counts as absent;
extra keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.json import quote_numbers, unquote_numbers, variant_kind
from parley.functions.numbers import figures_mean
from parley.functions.text import is_blank, strip_ws
from parley.operators.aliases import NAME_KINDS, canonicalize_names
from parley.settings import HOME_BANK, HOME_COUNTRY, NONE_MARKER, OFFER_KEYS

_TEXT_SCHEMA = ", ".join(f"{k} string" for k in OFFER_KEYS)


def offer_fields(records: DataFrame) -> DataFrame:
    """Raw reading of every offer key of object elements.

    For each key ``k`` adds ``k__kind`` (JSON type of its value, NULL when
    absent), ``k__v`` (the value as a variant) and ``k__text`` (a string's
    content, any other value's JSON text with numbers as written, NULL when
    absent or null).
    """
    is_obj = F.col("kind") == "object"
    texts = F.from_json(quote_numbers("element_json"), _TEXT_SCHEMA)
    df = records.withColumn("_texts", F.when(is_obj, texts))
    cols = []
    for k in OFFER_KEYS:
        v = F.when(is_obj, F.variant_get(F.col("element"), f"$.{k}", "variant"))
        cols += [v.alias(f"{k}__v"), unquote_numbers(F.col("_texts").getField(k)).alias(f"{k}__text")]
    df = df.select("*", *cols).drop("_texts")
    return df.select("*", *[variant_kind(f"{k}__v").alias(f"{k}__kind") for k in OFFER_KEYS])


def _given(k: str) -> Column:
    """The key is present with a non-null value."""
    return F.col(f"{k}__kind").isNotNull() & (F.col(f"{k}__kind") != "null")


def echoed_id() -> Column:
    return F.when(_given("dialog_id"), F.col("dialog_id__text"))


def id_mismatch() -> Column:
    """False only when the echo is a JSON integer (written without fraction
    or exponent) equal to the source id."""
    text = F.col("dialog_id__text")
    same = (
        (F.col("dialog_id__kind") == "number")
        & text.rlike(r"^-?[0-9]+$")
        & (text.try_cast("bigint") == F.col("dialog_id"))
    )
    return ~F.coalesce(same, F.lit(False))


def commission_value() -> Column:
    kind = F.col("transfer_commission__kind")
    return (
        F.when(kind == "number", F.try_variant_get(F.col("transfer_commission__v"), "$", "double"))
        .when(kind == "string", figures_mean(F.col("transfer_commission__text")))
        .otherwise(F.lit(None).cast("double"))
    )


def value_text(k: str) -> Column:
    """Text of an offer key's value: a string's content, any other value's
    JSON text; NULL when absent or null."""
    return F.when(_given(k), F.col(f"{k}__text"))


def fx_cost_value() -> Column:
    """Strings trimmed, numbers as written, other values as JSON text; NULL
    for absent, null, empty or blank values."""
    kind = F.col("fx_control_cost__kind")
    text = F.col("fx_control_cost__text")
    value = F.when(kind == "string", strip_ws(text)).when(_given("fx_control_cost"), text)
    return F.when(value.isNotNull() & ~is_blank(value), value)


def rate_value() -> Column:
    return F.when(_given("exchange_rate"), strip_ws(F.col("exchange_rate__text")))


def or_none(c: Column) -> Column:
    """The NONE marker for NULL, empty or blank values."""
    return F.when(c.isNull() | is_blank(c), F.lit(NONE_MARKER)).otherwise(c)


def _missing(c: Column) -> Column:
    t = strip_ws(c)
    return c.isNull() | (t == F.lit("")) | (t == F.lit(NONE_MARKER))


def conform_records(records: DataFrame, aliases: DataFrame, home_bank: str = HOME_BANK,
                    home_country: str = HOME_COUNTRY, keys: tuple[str, ...] = ("dialog_id",)) -> DataFrame:
    """Every decoded element with typed mart fields, ``accepted`` and the first
    ``reject_reason``; fields are filled for refused objects too, and NULL for
    elements that are not objects. ``keys`` as in ``explode_records``."""
    f = offer_fields(records)
    f = f.select(
        *keys,
        "pos",
        "kind",
        echoed_id().alias("echoed"),
        F.when(F.col("kind") == "object", id_mismatch()).alias("id_mismatch"),
        commission_value().alias("transfer_commission"),
        value_text("transfer_country").alias("raw_country"),
        value_text("competitor_bank").alias("raw_bank"),
        value_text("transfer_currency").alias("raw_currency"),
        fx_cost_value().alias("fx_norm"),
        rate_value().alias("rate_text"),
    )
    f = canonicalize_names(
        f,
        aliases,
        {"raw_country": NAME_KINDS["transfer_country"], "raw_bank": NAME_KINDS["competitor_bank"],
         "raw_currency": NAME_KINDS["transfer_currency"]},
        suffix="_canon",
    )
    is_obj = F.col("kind") == "object"
    reason = (
        F.when(~is_obj, F.lit("not_object"))
        .when(_missing(F.col("raw_bank")), F.lit("missing_bank"))
        .when(_missing(F.col("raw_country")), F.lit("missing_country"))
        .when(F.col("transfer_commission").isNull(), F.lit("missing_commission"))
        .when(F.col("raw_bank_canon") == F.lit(home_bank), F.lit("home_bank"))
        .when(F.col("raw_country_canon") == F.lit(home_country), F.lit("domestic"))
    )
    return f.select(
        *keys,
        "pos",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
        F.col("raw_country_canon").alias("transfer_country"),
        "transfer_commission",
        F.col("raw_bank_canon").alias("competitor_bank"),
        F.when(is_obj, or_none(F.col("fx_norm"))).alias("fx_control_cost"),
        F.when(is_obj, or_none(F.col("raw_currency_canon"))).alias("transfer_currency"),
        F.when(is_obj, or_none(F.col("rate_text"))).alias("exchange_rate"),
        "id_mismatch",
        "echoed",
        "raw_country",
        "raw_bank",
        "raw_currency",
        "fx_norm",
    )


# The operators below expose single steps of conform_records over object
# elements, for inspection and reports.


def _objects(records: DataFrame) -> DataFrame:
    return offer_fields(records.where(F.col("kind") == "object"))


def attach_dialog_id(records: DataFrame) -> DataFrame:
    """``dialog_id`` (source), ``pos``, ``echoed`` and ``id_mismatch``."""
    return _objects(records).select("dialog_id", "pos", echoed_id().alias("echoed"),
                                    id_mismatch().alias("id_mismatch"))


def parse_commission(records: DataFrame) -> DataFrame:
    return _objects(records).select("dialog_id", "pos", commission_value().alias("transfer_commission"))


def canonical_names(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Official country, bank and currency names of object elements."""
    f = _objects(records).select(
        "dialog_id", "pos", *[value_text(c).alias(c) for c in NAME_KINDS]
    )
    return canonicalize_names(f, aliases)


def normalize_fx_cost(records: DataFrame) -> DataFrame:
    return _objects(records).select("dialog_id", "pos", fx_cost_value().alias("fx_control_cost"))


def default_optionals(records: DataFrame, aliases: DataFrame) -> DataFrame:
    f = _objects(records).select(
        "dialog_id",
        "pos",
        fx_cost_value().alias("fx_control_cost"),
        value_text("transfer_currency").alias("transfer_currency"),
        rate_value().alias("exchange_rate"),
    )
    f = canonicalize_names(f, aliases, {"transfer_currency": NAME_KINDS["transfer_currency"]})
    return f.select(
        "dialog_id",
        "pos",
        or_none(F.col("fx_control_cost")).alias("fx_control_cost"),
        or_none(F.col("transfer_currency")).alias("transfer_currency"),
        or_none(F.col("exchange_rate")).alias("exchange_rate"),
    )


def require_core_fields(records: DataFrame) -> DataFrame:
    f = _objects(records).select(
        "dialog_id",
        "pos",
        value_text("competitor_bank").alias("bank"),
        value_text("transfer_country").alias("country"),
        commission_value().alias("commission"),
    )
    reason = (
        F.when(_missing(F.col("bank")), F.lit("missing_bank"))
        .when(_missing(F.col("country")), F.lit("missing_country"))
        .when(F.col("commission").isNull(), F.lit("missing_commission"))
    )
    return f.select("dialog_id", "pos", reason.isNull().alias("passes"), reason.alias("reason"))


def exclude_offers(records: DataFrame, aliases: DataFrame, home_bank: str = HOME_BANK,
                   home_country: str = HOME_COUNTRY) -> DataFrame:
    """Offers that pass the core-field check, with ``excluded`` and ``reason``
    (home_bank, domestic or NULL) decided on official names."""
    c = conform_records(records, aliases, home_bank, home_country)
    passing = c.where(
        F.col("accepted") | F.col("reject_reason").isin("home_bank", "domestic")
    )
    return passing.select(
        "dialog_id",
        "pos",
        F.col("reject_reason").isNotNull().alias("excluded"),
        F.col("reject_reason").alias("reason"),
    )


def accepted_offers(conformed: DataFrame) -> DataFrame:
    """The mart rows of a run: accepted records in mart column order."""
    return conformed.where(F.col("accepted")).select(
        "dialog_id",
        "transfer_country",
        "transfer_commission",
        "competitor_bank",
        "fx_control_cost",
        "transfer_currency",
        "exchange_rate",
        "id_mismatch",
    )


def rejected_records(conformed: DataFrame) -> DataFrame:
    return conformed.where(~F.col("accepted")).select("dialog_id", "pos", "reject_reason")
