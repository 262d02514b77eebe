import os

from pyspark.sql import functions as F

import corpus_pipeline
from parley.llm.mixing import mix_sources, tempered_weights
from parley.runtime import materialize


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sf001))
        sizes.append(docs.count())
        if stage is not corpus_pipeline.encode:
            assert docs.columns == columns, name
    start, known, single, cut, mixed, encoded = sizes
    assert start >= known > single >= cut == mixed == encoded > 0.6 * start


def test_odd_and_empty_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.001", "documents.parquet"))
    odd = docs.limit(1).selectExpr("cast(null as long) doc_id", "cast(null as string) text", "cast(null as string) lang", "cast(null as string) source", "n_chars")
    for rows in (docs.unionByName(odd), docs.limit(0)):
        kept = rows
        for _, stage in corpus_pipeline.STAGES:
            kept = materialize(stage(spark, kept, sf001))
        assert (kept.count() == 0) == rows.isEmpty()


def test_encoded_documents_can_be_put_in_the_mixed_order(spark, sf001, tokenizer_dir):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    mixed = mix_sources(docs, tempered_weights(docs)).orderBy("mix_slot", "mix_offset")
    encoded = materialize(corpus_pipeline.encode(spark, materialize(corpus_pipeline.mix_to_weights(spark, docs, sf001)), sf001))
    assert encoded.select("order_file").distinct().count() > 1
    assert [r.doc_id for r in encoded.orderBy("order_file", "order_row").collect()] == [r.doc_id for r in mixed.collect()]


def test_repeated_rows_and_copies_without_an_id_leave_one_document(spark, sf001):
    # made-up texts, each over 200 bytes and unlike the others
    text = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows = [(5, "once"), (7, "twice"), (7, "twice"), (3, "copied"), (None, "copied"), (None, "unnamed"), (None, "unnamed"), (9, "near"), (8, "near")]
    docs = spark.createDataFrame([(i, text(name) + " end" * (i == 9), "en", "web", 1) for i, name in rows], "doc_id long, text string, lang string, source string, n_chars long")
    single = materialize(corpus_pipeline.keep_one_of_each_group(spark, docs, sf001))
    left = corpus_pipeline.cut_repeated_passages(spark, single, sf001)
    want = [(3, text("copied")), (5, text("once")), (7, text("twice")), (8, text("near")), (None, text("unnamed"))]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=lambda r: r[0] or 99) == want


def test_documents_without_any_language_label_stay(spark, sf001):
    rows = [(1, "clean text", None), (2, "12 34", None), (3, None, "en"), (4, "", "en"), (5, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, sf001).collect()} == {1, 5}


def test_missing_languages_are_filled_and_own_columns_stay(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    hidden = docs.withColumns({"lang": F.when(F.col("doc_id") % 5 > 0, F.col("lang")), "score": F.lit(0.123), "n_bytes": F.lit("b"), "mix_slot": F.lit("m")})
    known = materialize(corpus_pipeline.keep_known_languages(spark, hidden, sf001))
    assert known.columns == hidden.columns and known.where("lang IS NULL").isEmpty()
    filled = known.where("doc_id % 5 = 0").select("doc_id", "lang").join(docs.where("lang IS NOT NULL").select("doc_id", F.col("lang").alias("marked")), "doc_id")
    assert filled.count() > 100 and filled.where("lang != marked").count() < 0.03 * filled.count()
    for _, stage in corpus_pipeline.STAGES[1:4]:
        known = materialize(stage(spark, known, sf001))
    assert known.columns == hidden.columns
    assert [tuple(r) for r in known.select("score", "n_bytes", "mix_slot").distinct().collect()] == [(0.123, "b", "m")]
