"""Token ids of many texts at once, by a byte-level BPE tokenizer.

Such a tokenizer first splits a text into words, each with the space before it,
and merges inside words only. No word goes on from a visible character into
white space, or from a letter into a full stop, so every text can be cut there
and the parts' ids follow one another as the whole text's do. Most parts recur:
Arrow finds the distinct ones of a slice of texts, only those not seen before are
encoded, and the slice's ids are gathered from them.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


# Bytes before which a word ends if a visible ASCII character or, for the first
# three, a character beyond ASCII comes before them.
_WHITE, _SIGNS = b" \n\t", b".,!?;:"
_ENDS = np.zeros(256, np.uint8)
_ENDS[list(_WHITE)], _ENDS[list(_SIGNS)] = 2, 1
_WORD = np.zeros(256, bool)
_WORD[[ord(c) for c in "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Offsets at which the texts are cut: each text's start, white space after
    a visible character, and a sentence sign after an ASCII letter or digit.
    Texts are UTF-8 bytes parted by ``bounds``."""
    ends = _ENDS[data]
    at = np.flatnonzero(ends)
    at = at[at > 0]
    last, second, third = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    # White space beyond ASCII is written C2 xx, E1 xx xx, E2 xx xx or E3 xx xx.
    beyond = (last >= 0x80) & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))
    visible = ((last > 0x20) & (last < 0x7F)) | beyond
    starts = np.zeros(len(data) + 1, bool)
    starts[at[np.where(ends[at] == 2, visible, _WORD[last])]] = True
    starts[bounds] = True
    return np.flatnonzero(starts[:-1])


class WordEncoder:
    """Ids as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them,
    special strings inside a text included.

    The tokenizer must be byte-level BPE with the usual word split and without
    normalisation; truncation and padding are switched off.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[bytes], at_once: int = 20_000) -> None:
        ids, sizes = [self.ids], []
        for i in range(0, len(words), at_once):
            texts = [w.decode() for w in words[i : i + at_once]]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes += map(len, found)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text ``i`` has the ids from ``offsets[i]`` to ``offsets[i + 1]``."""
        starts = word_starts(data, bounds)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        ends = np.append(starts, len(data)).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        _, offsets, text = words.dictionary.buffers()
        offsets, text = np.frombuffer(offsets, np.int64)[: len(words.dictionary) + 1].tolist(), text.to_pybytes()
        distinct = [text[a:b] for a, b in pairwise(offsets)]
        if len(self.known) > self.remembered:
            self._forget()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        which = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        sizes = self.ends[which + 1] - self.ends[which]
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat((self.ends[which] - total[:-1]).astype(np.int32), sizes)
        at += np.arange(total[-1], dtype=np.int32)
        return self.ids[at], total[np.searchsorted(starts, bounds)]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder: words that one task has met are known to the next."""
    return WordEncoder(path)
