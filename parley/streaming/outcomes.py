"""Classifying replies while model calls are logged.

The call log is read as a stream. A stateful aggregation per run and dialog
keeps the first successful attempt within the retry budget (smallest
attempt, then earliest request, then smallest call id); taking a minimum is
unaffected by a repeated delivery of the same call, so repeats count once.
In update mode a later successful attempt replaces an earlier failure.
Every micro-batch classifies the dialogs it touched and appends them,
tagged with its batch id; readers keep the latest batch per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.runtime import read_if_written
from parley.functions.json import allow_repeated_keys, chat_reply
from parley.operators.replies import classify_outcome, is_success


def first_success_state(call_stream: DataFrame, max_attempt: int = 3) -> DataFrame:
    good = is_success() & F.col("attempt").between(1, max_attempt)
    return call_stream.groupBy("run_date", "dialog_id").agg(
        F.min(F.when(good, F.struct("attempt", "requested_at", "call_id", "body"))).alias("first")
    )


def _classify_batch(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        replies = batch.select("run_date", "dialog_id", chat_reply(F.col("first.body")).alias("reply"))
        out = classify_outcome(replies).select("run_date", "dialog_id", "status", "method")
        out.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink_dir)

    return write


def start_outcome_stream(call_stream: DataFrame, sink_dir: str, checkpoint_location: str,
                         max_attempt: int = 3, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    allow_repeated_keys(call_stream.sparkSession)
    writer = (
        first_success_state(call_stream, max_attempt)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(_classify_batch(sink_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_outcomes(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per run and dialog: the outcome of its latest batch (no rows
    before the first batch)."""
    emitted = read_if_written(spark, sink_dir)
    if emitted is None:
        return spark.createDataFrame([], "run_date date, dialog_id bigint, status string, method int")
    latest = emitted.groupBy("run_date", "dialog_id").agg(
        F.max(F.struct("batch_id", "status", "method")).alias("_l")
    )
    return latest.select(
        "run_date", "dialog_id", F.col("_l.status").alias("status"), F.col("_l.method").cast("int").alias("method")
    )
