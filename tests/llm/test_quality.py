import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parley.llm.quality import RULES, apply_quality_rules, binomial_tail, certify_cutoffs, measure
from tests.llm.conftest import ODD_TEXTS


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            inside.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
        "base_failed": len(words) < 10 or 100 * len(inside) > 20 * len(words),
    }


def test_measures_match_a_plain_version(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, "a\r\na\na\n\n\n b \n b \n", *(" ".join(rng.choices("a b c d# é\n \t|".split(" "), k=rng.randrange(60))) for _ in range(200))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for r in measure(docs).collect():
        want = plain_measures(texts[r.doc_id])
        assert {k: r[k] for k in want} == want, repr(texts[r.doc_id])


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 10, 300, 5000) for k in (0, 1, 3, 9, 40) if k <= n]
    df = spark.createDataFrame(cases, "k long, n long").withColumn("p", binomial_tail(F.col("k"), F.col("n"), 0.01))
    for r in df.collect():
        want = sum(math.exp(math.lgamma(r.n + 1) - math.lgamma(i + 1) - math.lgamma(r.n - i + 1) + i * math.log(0.01) + (r.n - i) * math.log(0.99)) for i in range(r.k + 1))
        assert r.p == pytest.approx(want if r.k <= 0.01 * r.n else 1, rel=1e-9)


def test_cutoffs_need_enough_good_texts(spark):
    row = lambda good, symbols: ("en", good, False, symbols, 100, 0, 0, 100, 0, 0, 1)
    columns = "_of string, good boolean, base_failed boolean, n_symbols long, word_chars long, n_capitals long, n_exclamations long, n_words long, n_repeat_words long, n_dup_lines long, n_lines long"
    few = [row(True, 0)] * 100 + [row(False, 50)] * 20
    many = [row(True, 0)] * 4000 + [row(True, 45)] * 400 + [row(False, 55)] * 20
    assert certify_cutoffs(spark.createDataFrame(few, columns), "_of", allowed=0.01).count() == 0
    (found,) = certify_cutoffs(spark.createDataFrame(many, columns), "_of", allowed=0.01).collect()
    assert (found.rule, found.cutoff) == ("symbols", 0.5)  # the next one, 0.4, would lose a tenth of the good texts


def test_a_small_stratum_has_cutoffs_among_many_labels(spark):
    words = "one two three four five six seven eight nine ten"
    docs = spark.range(40_000).selectExpr(
        "id doc_id", "if(id < 820, 'small', 'large') lang", f"if(id < 20, '{words} ########################################', '{words}') text"
    )
    judged = apply_quality_rules(docs, docs.selectExpr("doc_id", "int(doc_id >= 20) quality"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(20))


def test_odd_rows_and_tables(spark):
    docs = spark.createDataFrame([(i, t, None if i % 2 else "en", 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, lang string, kept int")
    labels = spark.createDataFrame([(0, 1), (0, None), (None, 1), (5, 0), (5, 0)], "doc_id long, quality int")
    rows = apply_quality_rules(docs, labels).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.kept == (not r.base_failed) for r in rows)
    assert {r.doc_id for r in rows if r.lang is None} == set(range(1, len(ODD_TEXTS), 2))
    assert apply_quality_rules(docs.limit(0), labels.limit(0)).count() == 0


def test_good_texts_of_the_tables_are_kept(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", f"{name}.parquet"))
    judged = apply_quality_rules(read("documents"), read("labels")).join(read("labels"), "doc_id").where("not base_failed")
    share = dict(judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert share[1] >= 0.98 and share[0] < share[1]
    assert set(RULES)
