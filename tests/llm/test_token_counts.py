import random

import pytest
from tokenizers import Tokenizer

from parley.llm.token_counts import TokenCounter, count_tokens
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


def test_chunks_are_spliced_to_the_count_of_the_whole_text(path):
    whole = Tokenizer.from_file(path)
    counter = TokenCounter(path, chunk_chars=40, overlap=4)
    rng = random.Random(7)
    pieces = [" ", "  ", "\n", "word", "a", "é", "漢", ".", "'ll", "12", "<|endoftext|>", " the", " ", "\x1c", "x" * 60]
    for _ in range(400):
        text = "".join(rng.choices(pieces, k=rng.randrange(80)))
        assert counter.count(text) == len(whole.encode(text, add_special_tokens=False)), repr(text)


@pytest.mark.parametrize("text", ["и снова те же слова, " * 9000, "漢字かな交じり文。" * 9000, "<|endoftext|>" * 9000])
def test_no_call_takes_a_long_text_whole(path, text):
    counter, lengths = TokenCounter(path, chunk_chars=10_000, overlap=100), []
    words = counter.words
    counter.words = lambda part: lengths.append(len(part)) or words(part)
    assert counter.count(text) == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False))
    assert max(lengths) <= 10_100


def test_the_overlap_grows_over_a_long_word(path):
    text = "short words " * 20 + "x" * 3000 + " and more words" * 20
    counter = TokenCounter(path, chunk_chars=100, overlap=8)
    assert counter.count(text) == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False))


def test_odd_rows(spark, path):
    whole = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "kept", True) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, source string, N_Tokens boolean")
    rows = count_tokens(docs, path, limit=500).collect()
    assert set(rows[0].asDict()) == {"doc_id", "source", "n_bytes", "n_tokens", "over_limit"}
    for r in rows:
        text = ODD_TEXTS[r.doc_id] or ""
        n = len(whole.encode(text, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 500)
    assert count_tokens(docs.limit(0), path).count() == 0
