"""Transcripts in parts that fit a chat model's context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.operators.inference import PromptTemplate, render_prompt


def cut_text(text: Column, limit: int) -> Column:
    """``text`` as an array of parts with at most ``limit`` characters each.

    Each part is the longest one that ends with a line end or with the text; a
    longer line is cut after every ``limit`` characters. The parts put together
    are the text. One pass over the lines fills the part that is still open.
    """

    def add(state: Column, line: Column) -> Column:
        closed = F.when(state["open"] == "", state["closed"]).otherwise(F.array_append(state["closed"], state["open"]))
        last = F.greatest(F.ceil(F.char_length(line) / limit), F.lit(1)).cast("int")
        pieces = F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(line, (i - 1) * limit + 1, F.lit(limit)))
        longer = F.concat(state["open"], line)
        return F.when(
            F.char_length(longer) <= limit, F.struct(state["closed"].alias("closed"), longer.alias("open"))
        ).otherwise(F.struct(
            F.concat(closed, F.slice(pieces, F.lit(1), last - 1)).alias("closed"), F.element_at(pieces, -1).alias("open")
        ))

    start = F.struct(F.array().cast("array<string>").alias("closed"), F.lit("").alias("open"))
    return F.aggregate(F.split(text, r"(?<=\n)"), start, add, lambda state: F.array_append(state["closed"], state["open"]))


def transcript_parts(transcripts: DataFrame, limit: int = 4000) -> DataFrame:
    """One row for each part of each transcript, see ``cut_text``: ``part`` from
    1, ``n_parts``, ``n_chars`` and ``part_text``. An empty transcript has one
    empty part."""
    parts = transcripts.select("dialog_id", cut_text(F.col("full_dialog_text"), limit).alias("parts"))
    parts = parts.select("dialog_id", F.size("parts").alias("n_parts"), F.posexplode("parts").alias("at", "part_text"))
    return parts.select(
        "dialog_id", (F.col("at") + 1).alias("part"), "n_parts", F.char_length("part_text").alias("n_chars"), "part_text"
    )


def part_prompts(parts: DataFrame, template: PromptTemplate | None = None) -> DataFrame:
    """``dialog_id, part, prompt``: one prompt for each part of a transcript."""
    return render_prompt(parts.withColumnRenamed("part_text", "full_dialog_text"), template, ("dialog_id", "part"))
