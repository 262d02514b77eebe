"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to ``order`` bytes deep, holds
how often each byte followed. A byte costs the code length that its longest
known context gives it; a byte new to a context costs an escape (method C,
without exclusions) and is then priced one byte shorter. The language whose
frozen tree codes a text in the fewest bits is the prediction; of equal ones
the first in code-point order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.llm.batches import map_texts, text_slices
from parley.llm.hashing import KeyIndex
from parley.llm.samples import NothingToLearn, chosen_keys

UNKNOWN = "und"
_U = np.uint64

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z read as a-z


def grams(data: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """For each byte, itself and the ``order`` bytes before it as one number.
    Before the start of a text stand zeros."""
    data = _FOLD[data]
    out = data.astype(_U)
    for back in range(1, order + 1):
        out[back:] |= data[:-back].astype(_U) << _U(8 * back)
    for i in range(order):  # the i-th byte of a text has i bytes before it
        at = bounds[:-1][np.diff(bounds) > i] + i
        out[at] &= _U((1 << 8 * (i + 1)) - 1)
    return out


class ContextTrees:
    """Code lengths in bits, per language, of every byte in every known context."""

    def __init__(self, languages: list[str], order: int, counts: np.ndarray, keys: np.ndarray):
        """``counts[i, j]``: how often gram ``keys[i]`` occurs in language ``j``."""
        self.languages, self.order = languages, order
        self.index, self.bits, self.contexts, self.escapes = [], [], [], []
        for k in range(order + 1):
            shorter, at = np.unique(keys & _U((1 << 8 * (k + 1)) - 1), return_inverse=True)
            c = np.zeros((len(shorter), len(languages)))
            np.add.at(c, at, counts)
            contexts, of = np.unique(shorter >> _U(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, c)
            np.add.at(kinds, of, c > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
                seen = -np.log2(c / (total + kinds)[of])
            bits = np.where(c > 0, seen, escape[of] + self._cost(shorter & _U((1 << 8 * k) - 1), k - 1))
            self.index.append(KeyIndex(shorter))
            self.bits.append(bits.astype(np.float32))
            self.contexts.append(KeyIndex(contexts))
            self.escapes.append(escape.astype(np.float32))

    def _cost(self, keys: np.ndarray, k: int) -> np.ndarray:
        if k < 0:
            return np.full((len(keys), len(self.languages)), 8, np.float32)
        at = self.index[k].find(keys)
        out = self.bits[k][at]
        new = np.flatnonzero(at < 0)
        if len(new):
            rest = keys[new]
            context = self.contexts[k].find(rest >> _U(8))
            escape = np.where(context[:, None] >= 0, self.escapes[k][context], 0)
            out[new] = escape + self._cost(rest & _U((1 << 8 * k) - 1), k - 1)
        return out

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits that each language's tree needs for each text."""
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        if len(data):
            full = np.flatnonzero(np.diff(bounds))
            cost = self._cost(grams(data, bounds, self.order), self.order)
            out[full] = np.add.reduceat(cost, bounds[full], axis=0, dtype=np.float64)
        return out


def learn_languages(
    labelled: DataFrame, order: int = 3, per_language: int = 1000, key: str = "doc_id",
    text: str = "text", language: str = "lang",
) -> ContextTrees:
    """Context trees of every language in ``labelled``.

    They are learned from at most ``per_language`` whole texts of each
    language, those with the smallest hashed keys, so that the trees stay
    small however many rows there are. Rows without text or language are
    passed over. Raises ``NothingToLearn`` if no row is left.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text")
    )
    chosen = chosen_keys(rows, "key", "language", per_language)

    def count(batches):
        for batch, data, bounds in text_slices(batches, "text"):
            names = np.array(batch.column("language").to_pylist(), object)
            found = grams(data, bounds, order)
            of = np.repeat(names, np.diff(bounds))
            for name in set(names):
                keys, n = np.unique(found[of == name], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n)],
                    names=["language", "gram", "n"],
                )

    counts = (
        rows.join(F.broadcast(chosen), "key").select("language", "text")
        .mapInArrow(count, "language string, gram long, n long")
        .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    if counts.empty:
        raise NothingToLearn("no labelled text to learn languages from")
    languages = sorted(counts["language"].unique())
    keys, at = np.unique(counts["gram"].to_numpy(np.int64).view(_U), return_inverse=True)
    table = np.zeros((len(keys), len(languages)))
    table[at, np.searchsorted(languages, counts["language"])] = counts["n"]
    return ContextTrees(languages, order, table, keys)


def identify_languages(docs: DataFrame, trees: ContextTrees, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, from its whole text.

    ``score`` is the predicted language's share of probability, all languages
    being equally likely before. A text that is null or has no letter gets
    ``und`` and 0. Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def make():
        trees = shared.value
        names = np.array(trees.languages, object)

        def compute(rows, data, bounds):
            bits = trees.code_lengths(data, bounds)
            best = bits.argmin(1)
            share = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
            return [pa.array(names[best], pa.string()), share]

        return compute

    new = {"lang_pred": T.StringType(), "score": T.DoubleType()}
    marked = docs.withColumn("_letters", has_letter(F.col(text)))
    found = map_texts(marked, text, new, make, drop=drop)
    return found.withColumns({
        "lang_pred": F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(F.col("_letters"), F.col("score")).otherwise(0.0),
    }).drop("_letters")


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
