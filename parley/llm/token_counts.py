"""Exact token counts of texts of any length.

A byte-level BPE tokenizer first splits a text into words, each with the
space before it, and never merges across that split. It finds words from left
to right, so from the start of any word on, a text is encoded as if it began there.

* A document longer than ``chunk_chars`` is encoded in chunks, each with the
  offsets of its words. The text around a chunk's end is encoded a second time
  from another start. Where both find a word to start, the first knows all that
  comes before and the second what follows, so the text is spliced there. Where
  they agree nowhere (a long word), the overlap doubles until they do or the
  document ends.
* Shorter documents are cut between two visible characters parted by one
  space, and the counts of short parts are remembered, as words recur.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parley.llm.batches import map_texts

# Visible characters: printable ASCII, and Latin letters and signs after the no-break space.
_VISIBLE = "[!-~¡-ɏ]"
_CUT = re.compile(f"(?<={_VISIBLE}) (?={_VISIBLE})")


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    The tokenizer must be byte-level BPE with the usual word split and without
    normalisation, truncation or padding.
    """

    def __init__(self, path: str, chunk_chars: int = 1 << 16, overlap: int = 1 << 10, remembered: int = 1_000_000):
        from tokenizers import Tokenizer, processors

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # a word's offset includes its space
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsure = max(map(len, ["  ", *special]))  # so near a chunk's end, a special string may be cut
        self.chunk_chars, self.overlap, self.remembered = chunk_chars, overlap, remembered
        self.known: dict[str, int] = {}

    def part_counts(self, parts: list[str]) -> list[int]:
        """Tokens of each part; unknown parts are encoded in one call."""
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        counts = list(map(known.get, parts))
        if None in counts:
            new = list({p for p, n in zip(parts, counts) if n is None})
            found = dict(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
            known.update((p, n) for p, n in found.items() if len(p) <= 64)
            counts = [found[p] if n is None else n for p, n in zip(parts, counts)]
        return counts

    @staticmethod
    def parts(text: str) -> list[str]:
        """``text`` cut at its safe places; every part but the first
        starts with its space."""
        first, *rest = _CUT.split(text)
        return [first, *[" " + p for p in rest]]

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """(each word's offset, the tokens before it, all tokens)."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        first = np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1))
        return np.array(found.offsets, np.int64)[first, 0], first, len(found)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk_chars:
            return sum(self.part_counts(self.parts(text)))
        total, start = 0, 0
        while True:
            end, overlap = start + self.chunk_chars, self.overlap
            while True:
                stop = end + overlap
                offsets, before, n = self.words(text[start:stop])
                if stop >= len(text):
                    return total + n
                again = self.words(text[end : stop + overlap])[0]
                common = np.intersect1d(start + offsets, end + again)
                common = common[(common > end) & (common <= stop - self.unsure)]
                if len(common):
                    break
                overlap *= 2
            total += int(before[np.searchsorted(offsets, common[0] - start)])
            start = int(common[0])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to each row.

    ``tokenizer`` is the path of a byte-level BPE file for the ``tokenizers``
    library, readable on every executor. Special strings inside a text count
    as the library counts them. A null or empty text has 0 bytes and tokens.
    The text column is left out; other columns stay, but for those the new
    ones replace.
    """

    def make():
        counter = TokenCounter(tokenizer)

        def compute(rows, data, bounds):
            counts = np.array([counter.count(t or "") for t in rows.column(text).to_pylist()], np.int64)
            return [np.diff(bounds), counts, counts > limit]

        return compute

    new = {"n_bytes": T.LongType(), "n_tokens": T.LongType(), "over_limit": T.BooleanType()}
    return map_texts(docs, text, new, make, drop=(text,))
