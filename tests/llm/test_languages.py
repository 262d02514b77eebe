import math
import os

import pytest
from pyspark.sql import functions as F

from parley.llm.languages import identify_languages, learn_languages
from parley.llm.queries import document_languages


def slow_bits(text, training, order):
    """Code length of ``text`` under one language's contexts, byte by byte."""
    seen = {}
    for t in training:
        t = bytes(order) + t.lower().encode()
        for i in range(order, len(t)):
            for k in range(order + 1):
                counts = seen.setdefault(t[i - k : i], {})
                counts[t[i]] = counts.get(t[i], 0) + 1
    bits, t = 0.0, bytes(order) + text.lower().encode()
    for i in range(order, len(t)):
        for k in range(order, -1, -1):
            counts = seen.get(t[i - k : i])
            if not counts:
                continue
            total = sum(counts.values()) + len(counts)
            if t[i] in counts:
                bits -= math.log2(counts[t[i]] / total)
                break
            bits -= math.log2(len(counts) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_match_a_plain_version(spark):
    rows = [(0, "the cat and the hat", "en"), (1, "that thing there", "en"), (2, "le chat et la tête", "fr"), (3, "été", "fr")]
    trees = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), order=2)
    import numpy as np

    texts = ["the hat", "", "z", "la fête été", "Then"]
    data = "".join(texts).encode()
    bounds = np.cumsum([0, *(len(t.encode()) for t in texts)])
    bits = trees.code_lengths(np.frombuffer(data, np.uint8), bounds)
    for i, text in enumerate(texts):
        for j, language in enumerate(trees.languages):
            want = slow_bits(text, [t for _, t, lang in rows if lang == language], 2)
            assert bits[i, j] == pytest.approx(want, rel=1e-5)


def test_odd_rows(spark):
    rows = [(0, "the cat", "en"), (0, "le chat", "fr"), (2, None, "fr"), (3, "12 !!", None), (4, "", "en"), (5, "the hat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("Score", F.lit("old"))
    trees = learn_languages(docs)
    found = {(r.doc_id, r.text): (r.lang_pred, r.score) for r in identify_languages(docs, trees).collect()}
    assert found[2, None] == found[3, "12 !!"] == found[4, ""] == ("und", 0.0)
    assert found[5, "the hat"][0] == "en" and 0.5 < found[5, "the hat"][1] <= 1
    assert identify_languages(docs.limit(0), trees).count() == 0
    with pytest.raises(ValueError):
        learn_languages(docs.limit(0))


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    held_out = document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    right, n = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right >= 0.98
