"""The package's jobs over a folder of tables, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.archives import read_bundles, write_bundles
from parley.llm.languages import UNKNOWN, identify_languages, learn_languages
from parley.llm.mixing import mix_sources, tempered_weights
from parley.llm.near_duplicates import group_near_duplicates
from parley.llm.near_vectors import group_near_vectors
from parley.llm.packing import pack_pieces, tokenize_pieces
from parley.llm.pieces import encode_pieces
from parley.llm.quality import apply_quality_rules
from parley.llm.repeats import remove_repeats
from parley.llm.samples import NothingToLearn
from parley.llm.token_counts import count_tokens
from parley.llm.toxicity import learn_toxicity, score_toxicity
from parley.runtime import materialize


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    """A row's fold by the checksum of its key, the same in every run."""
    return F.crc32(F.col(key).cast("string")) % folds


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, _tokenizer("byte_bpe_50k.json"))


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them, to
    compare the encodings of two runs or library versions."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, _tokenizer("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents is
    held out from learning, to measure accuracy on. Without any labelled text
    every language is unknown."""
    docs = _table(spark, sf_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    try:
        trees = learn_languages(docs.where(~held_out))
    except NothingToLearn:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = identify_languages(docs.select("doc_id", "text"), trees, drop=("text",))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document. A fifth of the labels is held out
    from learning, to measure accuracy on. Without labelled texts of both kinds
    there is no evidence against any document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    try:
        model = learn_toxicity(docs, _table(spark, sf_dir, "labels").where(~held_out))
    except NothingToLearn:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    scored = score_toxicity(docs, model, drop=("text",))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it. Of the
    good documents that pass the base limits, at most one in twenty is rejected
    in any language."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    judged = apply_quality_rules(docs, _table(spark, sf_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, equal payloads once, and read the archives back."""
    records = read_bundles(write_bundles(_table(spark, sf_dir, "pages")))
    page = lambda name: F.nullif(F.regexp_replace(name, "^urn:page:", ""), F.lit("")).cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def near_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent; one
    document of each group is kept."""
    return group_near_duplicates(_table(spark, sf_dir, "documents"), percent=85)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes that
    occur more than once in all documents."""
    kept = remove_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"), width=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order in which training reads all documents, so that at any point
    each source has the share that the root of its size gives it."""
    docs = _table(spark, sf_dir, "documents")
    mixed = mix_sources(docs.select("doc_id", "source", "text"), tempered_weights(docs))
    return mixed.select("doc_id", "source", F.octet_length("text").alias("n_bytes"), "mix_slot", "mix_offset")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return group_near_vectors(_table(spark, sf_dir, "embeddings"), least=0.95)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's ids lie in training sequences of 2,048 tokens,
    with a checksum of the ids for the job that writes the sequences."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    pieces = tokenize_pieces(docs, _tokenizer("byte_bpe_50k.json"), capacity=2048)
    # kept before they are packed: in one stage both steps would hold a Python process for each core
    light = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack_pieces(light, capacity=2048)
