"""From raw documents to token ids: each stage reads what the one before kept.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.languages import UNKNOWN, has_letter, identify_languages, learn_languages
from parley.llm.mixing import mix_sources, tempered_weights
from parley.llm.near_duplicates import group_near_duplicates
from parley.llm.pieces import encode_pieces
from parley.llm.repeats import remove_repeats
from parley.llm.samples import NothingToLearn
from parley.runtime import materialize


def _beside(docs: DataFrame, new: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)``, which adds the columns ``new``. Columns of the documents
    with such names are renamed meanwhile; ``_restored`` gives them back."""
    return step(docs.withColumnsRenamed({c: f"own__{c}" for c in docs.columns if c.lower() in new}))


def _restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own ``columns`` as they were before ``_beside``."""
    return rows.select(*[F.col(f"own__{c}").alias(c) if f"own__{c}" in rows.columns else F.col(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be told; those without text or letters
    go. A missing ``lang`` is filled with the language that the text is written
    in. Where no text has a language to learn from, all with a letter stay."""
    try:
        trees = learn_languages(docs)
    except NothingToLearn:
        return docs.where(has_letter(F.col("text")))
    found = _beside(docs, ("lang_pred", "score"), lambda rows: identify_languages(rows, trees))
    known = found.where(F.col("lang_pred") != UNKNOWN)
    return _restored(known.withColumn("lang", F.coalesce("lang", "lang_pred")), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares four in five of its five-word
    shingles: the one with the smallest id. Repeated rows and rows without an
    id are copies like any other, so each row gets a key of its own first."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = group_near_duplicates(rows, percent=80, key="_row", words=5).select("_row", "component_id")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first)
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once. A document
    with nothing left goes; a character that a cut splits goes too."""
    kept = _beside(docs, ("n_bytes", "n_removed", "n_spans", "kept_bytes"), lambda rows: remove_repeats(rows, width=200))
    text = F.when(F.col("n_removed") == 0, F.decode("kept_bytes", "UTF-8")).otherwise(_valid_text(F.col("kept_bytes")))
    left = kept.withColumn("text", text).where(F.trim("text") != "")
    left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return _restored(left, docs.columns)


def _valid_text(data):
    return F.regexp_replace(F.make_valid_utf8(data.cast("string")), "�", "")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents, in the order that gives each source its weight."""
    weights = tempered_weights(docs)
    return _restored(_beside(docs, ("mix_slot", "mix_offset"), lambda rows: mix_sources(rows, weights)), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids, source offsets and decoded text of each document.

    Readers of a table may get its rows in any order. ``order_file`` and
    ``order_row`` keep each document's place in the table read here: sorted by
    both, the result has that table's order.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    placed = docs.withColumns({"order_file": F.col("_metadata.file_name"), "order_row": F.col("_metadata.row_index")})
    return encode_pieces(placed, model)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each kept as a table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
