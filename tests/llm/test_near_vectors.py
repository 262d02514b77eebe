import numpy as np
import pytest

from parley.llm import near_vectors
from parley.llm.near_vectors import group_near_vectors


def plain_groups(vectors, least):
    sound = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in vectors]
    unit = np.array([np.array(v) / np.linalg.norm(v) if ok else np.zeros(6) for v, ok in zip(vectors, sound)])
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    low = np.arange(len(vectors))
    for _ in vectors:
        low = np.minimum(low, np.where(linked, low, len(vectors)).min(1))
    return {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(linked.sum(1), low))}


@pytest.mark.parametrize("members", [7, 2048])
def test_same_as_comparing_all(spark, monkeypatch, members):
    monkeypatch.setattr(near_vectors, "MEMBERS", members)
    monkeypatch.setattr(near_vectors, "VISITORS", 20 * members)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    vectors = [(centres[i % 12] + rng.normal(size=6) * 0.25).tolist() for i in range(400)]
    vectors += [vectors[0]] * 30 + [[2 * x for x in vectors[1]], None, [], [0.0] * 6, [float("nan")] * 6, [None] * 6, [float("inf"), *[1.0] * 5], [1e300] * 6]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, kept string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in group_near_vectors(df).collect()}
    vectors[-1] = [1.0] * 6
    assert found == plain_groups(vectors, 0.95)
    assert group_near_vectors(df.limit(0)).count() == 0
