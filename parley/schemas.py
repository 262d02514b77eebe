"""Declared schemas of the source tables and of the pricing mart."""

from __future__ import annotations

from pyspark.sql import types as T

DIALOGS = T.StructType(
    [
        T.StructField("object_id", T.LongType()),
        T.StructField("split_entityid", T.StringType()),
        T.StructField("startedat", T.TimestampNTZType()),
        T.StructField("endedat", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PHRASES = T.StructType(
    [
        T.StructField("object_id", T.LongType()),
        T.StructField("dialog_entityid", T.LongType()),
        T.StructField("startedat", T.TimestampNTZType()),
        T.StructField("speakertype", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

MODEL_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("dialog_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)

ALIASES = T.StructType(
    [
        T.StructField("alias_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("canonical", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

SPLITS = T.StructType(
    [
        T.StructField("split_entityid", T.StringType()),
        T.StructField("split_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

PRICE_MART = T.StructType(
    [
        T.StructField("dialog_id", T.LongType()),
        T.StructField("transfer_country", T.StringType()),
        T.StructField("transfer_commission", T.DoubleType()),
        T.StructField("competitor_bank", T.StringType()),
        T.StructField("fx_control_cost", T.StringType()),
        T.StructField("transfer_currency", T.StringType()),
        T.StructField("exchange_rate", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DECLARED = {
    "dialogs": DIALOGS,
    "phrases": PHRASES,
    "model_calls": MODEL_CALLS,
    "aliases": ALIASES,
    "splits": SPLITS,
    "price_mart": PRICE_MART,
}
