"""The queries over whole tables, on odd and on empty ones."""

import os

import pytest

from parley.llm import queries as L

LEARNED = {
    "document_languages": {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"},
    "document_toxicity": {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"},
}
COLUMNS = LEARNED | {
    "repeated_passages": {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string"},
    "token_counts": {"doc_id": "bigint", "n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean"},
    "near_duplicate_texts": {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint", "kept": "boolean"},
    "piece_digests": {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"},
    "mixed_sources": {"doc_id": "bigint", "source": "string", "n_bytes": "int", "mix_slot": "bigint", "mix_offset": "bigint"},
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_one_row_for_each_document(spark, sf001, tmp_path, tokenizer_dir, name):
    folder = os.path.join(os.path.dirname(sf001), "odd")
    found = getattr(L, name)(spark, folder)
    assert dict(found.dtypes) == COLUMNS[name]
    ids = sorted(r.doc_id for r in found.select("doc_id").collect())
    assert ids == sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    empty = getattr(L, name)(spark, str(tmp_path))
    assert dict(empty.dtypes) == COLUMNS[name] and empty.count() == 0


@pytest.mark.parametrize("name", sorted(LEARNED))
def test_documents_without_any_label(spark, tmp_path, name):
    docs = [(1, "some text", None), (2, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = getattr(L, name)(spark, str(tmp_path)).collect()
    assert {r.score for r in rows} == {0.0} and len(rows) == 2
