import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from parley.llm.batches import flat_bytes
from parley.llm.packing import pack_pieces, plan_best_fit, tokenize_pieces
from parley.llm.queries import packed_documents
from parley.llm.token_ids import WordEncoder
from tests.llm.conftest import ODD_TEXTS


def places(runs, counts):
    """Every piece of a plan as (sequence, offset, length)."""
    by_length = {n: runs[runs[:, 0] == n] for n in counts}
    for length, count in counts.items():
        own = by_length[length][np.argsort(by_length[length][:, 1])]
        for run, end in zip(own, [*own[1:, 1], count]):
            for i in range(end - run[1]):
                yield int(run[2] + i // run[3]), int(run[4] + i % run[3] * length), length


def one_by_one(counts, capacity):
    """Rooms left by best fit when each piece is placed on its own."""
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [i for i, room in enumerate(rooms) if room >= length]
            at = min(fits, key=rooms.__getitem__) if fits else len(rooms)
            rooms[at:at + 1] = [(rooms[at] if fits else capacity) - length]
    return sorted(rooms)


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_plan_equals_best_fit_piece_by_piece(capacity):
    rng = np.random.default_rng(capacity)
    for size in (1, 50, 300):
        counts = Counter(rng.integers(1, capacity + 1, size).tolist()) + Counter({capacity // 2 + 1: size // 3})
        filled = Counter()
        for sequence, offset, length in sorted(places(plan_best_fit(counts, capacity), counts)):
            assert offset == filled[sequence]
            filled[sequence] += length
        assert sorted(capacity - n for n in filled.values()) == one_by_one(counts, capacity)
    assert len(plan_best_fit({}, capacity)) == 0


def test_documents_are_packed_whole(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = [*ODD_TEXTS, "ünï cödé " * 700, "слово и слово — " * 300, "漢字" * 900, " a  <|endoftext|>  b"]
    rows = [(i, t, "kept", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, note string, offset int").repartition(3)
    packed = pack_pieces(tokenize_pieces(docs, path, capacity=100), capacity=100)
    assert packed.columns == ["doc_id", "note", "piece", "start", "length", "ids", "sequence_id", "offset"]
    found, filled = {}, Counter()
    for r in packed.orderBy("doc_id", "piece").collect():
        ids = found.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.length * 4 == len(r.ids) and (r.piece == 0 or r.length == 100)
        ids += np.frombuffer(r.ids, "<u4").tolist()
    library = Tokenizer.from_file(path)
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for r in packed.orderBy("sequence_id", "offset").collect():
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 100


def test_ids_equal_the_library_on_mixed_texts(tokenizer_dir):
    """Texts drawn from characters at which words may or may not end."""
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    parts = [
        *" .,'<>|!?:;aB7²漢。ñ\u3000\u00a0\u2003—😀\x85\x1c\x00\n\t\r", "  ", "'s", "<|endoftext|>", "the", "42",
    ]
    pick = random.Random(3)
    texts = ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(5000)]
    ids, ends = WordEncoder(path, remembered=1000).encode(*flat_bytes(pa.array(texts)))
    wanted = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in pairwise(ends)] == [w.ids for w in wanted]


def test_pieces_that_do_not_fit_are_refused(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(spark.createDataFrame([(9,)], "length long"), capacity=8)


def test_query_on_odd_and_empty_documents(spark, sf0001, tmp_path):
    found = packed_documents(spark, sf0001)
    assert dict(found.dtypes) == {
        "doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint",
        "sequence_id": "bigint", "offset": "bigint",
    }
    assert found.select("doc_id").distinct().count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert packed_documents(spark, str(tmp_path)).count() == 0
