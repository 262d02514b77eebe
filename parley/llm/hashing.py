"""Vectorised hashing: spans of byte arrays, and lookup of 64-bit keys."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = _U(0xD1342543DE82EF95 & ~7 | 3)  # 3 modulo 8: differences of its powers keep few factors of two


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def byte_values(seed: int = 1) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15) + _U(seed))


class SpanHasher:
    """Hashes of any spans of one byte array, each in constant time.

    The hash of a span is a polynomial of its bytes' values modulo 2**64, read
    from running sums and shifted back to its start.
    """

    _inverse = _U(pow(int(_BASE), -1, 1 << 64))
    _powers = _inverses = np.ones(1, _U)

    def __init__(self, data: np.ndarray, values: np.ndarray):
        cls = SpanHasher
        if len(cls._powers) <= len(data):
            size = 1 << (len(data) + 1).bit_length()
            cls._powers = np.cumprod(np.concatenate([[_U(1)], np.full(size, _BASE)]), dtype=_U)
            cls._inverses = np.cumprod(np.concatenate([[_U(1)], np.full(size, cls._inverse)]), dtype=_U)
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum(values[data] * cls._powers[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverses[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` bytes, by their start."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self._inverses[:n]) if n > 0 else np.zeros(0, _U)


class KeyIndex:
    """Positions of distinct 64-bit keys, found for many keys at once (open addressing)."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, (4 * len(keys)).bit_length())
        self.shift, self.mask = _U(64 - bits), (1 << bits) - 1
        self.keys, self.at = np.zeros(1 << bits, _U), np.full(1 << bits, -1, np.int32)
        left, slots = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.at[slots] < 0
            _, first = np.unique(slots[free], return_index=True)
            chosen = np.flatnonzero(free)[first]
            self.keys[slots[chosen]], self.at[slots[chosen]] = keys[left[chosen]], left[chosen]
            rest = np.ones(len(left), bool)
            rest[chosen] = False
            left, slots = left[rest], (slots[rest] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _U(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slots = self._slots(keys)
        found = self.at[slots]
        off = (found >= 0) & (self.keys[slots] != keys)
        left, slots = np.flatnonzero(off), slots[off]
        while len(left):
            slots = (slots + 1) & self.mask
            found[left] = self.at[slots]
            off = (found[left] >= 0) & (self.keys[slots] != keys[left])
            left, slots = left[off], slots[off]
        return found
