import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parley.llm.batches import text_slices
from parley.llm.hashing import SpanHasher, byte_values
from parley.llm.repeats import anchored_runs, remove_repeats
from tests.llm.conftest import ODD_TEXTS


def plain_removal(texts, width):
    seen = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if seen[t[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)


@pytest.mark.parametrize("width", [8, 40, 200])
def test_same_as_counting_every_string(spark, width):
    rng = random.Random(width)
    random_text = lambda n, letters="abé ": "".join(rng.choices(letters, k=n))
    passages = [random_text(n, "abcdefgh ") for n in (width - 1, width, width + 1, 3 * width)]
    texts = [*ODD_TEXTS, "ab" * 3 * width, "=" * 2 * width, "=" * (width - 1)]
    for _ in range(120):
        texts.append("".join(rng.choice([*passages, random_text(30, "abcdefgh "), random_text(width)]) for _ in range(rng.randrange(5))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_spans string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in remove_repeats(docs.repartition(5), width).collect()}
    for i, want in enumerate(plain_removal([(t or "").encode() for t in texts], width)):
        assert found[i] == want, (i, texts[i])
    assert remove_repeats(docs.limit(0), width).count() == 0


def test_hashing_a_large_batch_takes_little_memory(monkeypatch):
    """Random letters stand for texts; a worker's arrays are bounded by a slice, not by the batch."""
    monkeypatch.setattr(SpanHasher, "_powers", np.ones(1, np.uint64))
    monkeypatch.setattr(SpanHasher, "_inverses", np.ones(1, np.uint64))
    letters = np.random.default_rng(5).integers(97, 123, 6 << 20, np.uint8).tobytes().decode()
    batch = pa.record_batch({"text": [letters[i : i + 4096] for i in range(0, len(letters), 4096)]})
    tracemalloc.start()
    try:
        found = sum(len(anchored_runs(SpanHasher(data, byte_values(21)), bounds, 200)[0]) for _, data, bounds in text_slices([batch], "text"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 0
    assert peak < 64 << 20, f"{peak >> 20} MB"
