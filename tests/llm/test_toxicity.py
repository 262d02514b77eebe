import os
import random

import pytest
from pyspark.sql import functions as F

from parley.llm.queries import document_toxicity
from parley.llm.toxicity import learn_toxicity, maximal_runs, score_toxicity
from tests.llm.conftest import ODD_TEXTS


def plain_runs(scores, offset=0):
    """Take the best run (the shortest, then the first), and go on to both sides of it."""
    best = max(((sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    i = -best[2]
    j = i - best[1]
    return [*plain_runs(scores[:i], offset), (offset + i, offset + j, best[0]), *plain_runs(scores[j:], offset + j)]


def test_maximal_runs_match_the_recursive_definition():
    rng = random.Random(1)
    for _ in range(500):
        scores = [rng.choice([-4, -3, -1.5, -1, 1, 2.25, 5]) * (1 + rng.random()) for _ in range(rng.randrange(14))]
        found, want = maximal_runs(scores), plain_runs(scores)
        assert [x[:2] for x in found] == [x[:2] for x in want]
        assert [x[2] for x in found] == pytest.approx([x[2] for x in want])


@pytest.fixture(scope="module")
def model(spark):
    # Invented texts: "grumpf" marks the toxic ones.
    rng = random.Random(2)
    filler = lambda: rng.choices("the and cat tree house runs over under blue".split(), k=30)
    rows = [(i, " ".join(filler() + ["grumpfy", "grumpf"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return learn_toxicity(docs.drop("toxic"), docs.drop("text"))


def test_passages_and_odd_rows(spark, model):
    texts = [*ODD_TEXTS, "The cat runs. GRUMPF! grumpfish tree"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, Score string")
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    toxic = rows.pop(len(texts) - 1)
    assert toxic.predicted == 1 and texts[-1][toxic.passages[0].start : toxic.passages[0].end] == "GRUMPF! grumpfish"
    assert all(r.predicted == 0 and 0 <= r.score < 0.5 and not r.passages for r in rows.values())
    assert score_toxicity(docs.limit(0), model).count() == 0
    with pytest.raises(ValueError):
        learn_toxicity(docs, spark.createDataFrame([(0, 1), (1, None)], "doc_id long, toxic int"))


def test_held_out_accuracy(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    held_out = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    right, n = held_out.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert n > 500 and right >= 0.97
