"""Keeping transcripts current while phrases arrive as a stream.

The phrase stream is semi-joined with the selected dialogs (a static table)
and aggregated per dialog with a stateful streaming aggregation in update
mode: each micro-batch emits the full, re-sorted line set of every dialog it
touched, so a phrase that arrives days late updates its transcript. No
watermark is set, since no phrase may be dropped for lateness; the state
holds one entry per selected dialog.

Each micro-batch is appended to a sink folder tagged with its batch id.
Replaying a batch after a restart writes the same rows again under the same
id, and readers keep the latest batch per dialog, so input is neither lost
nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.runtime import read_if_written
from parley.operators.transcripts import LINE_SEPARATOR, dialog_multiplicity, line_item, repeat_lines
from parley.runtime import broadcast_if_small


def transcript_state(phrase_stream: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Streaming per-dialog line items for the selected dialogs."""
    ids = broadcast_if_small(selected_ids.select(F.col("dialog_id").alias("dialog_entityid")))
    p = phrase_stream.where(F.col("text").isNotNull()).join(ids, "dialog_entityid", "left_semi")
    return p.groupBy(F.col("dialog_entityid").alias("dialog_id")).agg(
        F.collect_list(line_item()).alias("items")
    )


def _append_batch(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink_dir)

    return write


def start_transcript_stream(phrase_stream: DataFrame, selected_ids: DataFrame, sink_dir: str,
                            checkpoint_location: str, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming job; ``available_now`` consumes what is there and stops."""
    writer = (
        transcript_state(phrase_stream, selected_ids)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(_append_batch(sink_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_transcripts(spark: SparkSession, sink_dir: str, selected: DataFrame) -> DataFrame:
    """Transcripts as of the last batch: one row per selected dialog, ``''``
    for a dialog with no line yet, each line repeated once per qualifying
    dialog row."""
    counts = dialog_multiplicity(selected)
    emitted = read_if_written(spark, sink_dir)
    if emitted is None:
        return counts.select("dialog_id", F.lit("").alias("full_dialog_text"))
    latest = emitted.groupBy("dialog_id").agg(F.max(F.struct("batch_id", "items")).alias("_l"))
    latest = latest.select("dialog_id", F.col("_l.items").alias("items"))
    out = counts.join(latest, "dialog_id", "left")
    lines = F.transform(F.array_sort("items"), lambda i: F.concat(i["s"], F.lit(": "), i["x"]))
    text = F.coalesce(F.array_join(repeat_lines(lines, F.col("k")), LINE_SEPARATOR), F.lit(""))
    return out.select("dialog_id", text.alias("full_dialog_text"))
