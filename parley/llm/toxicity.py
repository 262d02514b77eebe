"""Toxic passages: maximum-scoring runs of words, calibrated by chance.

Each word's score is the log-odds of meeting it in toxic rather than other
texts, smoothed by a Dirichlet prior centred on the odds of its first letters,
so that inflected forms share evidence, less a small charge. One linear scan
finds every maximal run of positive total. Under chance alone the best run of
a text grows with its length like an extreme value; what exceeds that is
evidence, and a logistic curve turns a text's evidence into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.llm.batches import map_texts, text_slices
from parley.llm.hashing import KeyIndex, SpanHasher, byte_values
from parley.llm.samples import NothingToLearn, chosen_keys

STEM_BYTES = 5
FOLDS = 4
_U = np.uint64
_VALUES = byte_values(5)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


@dataclass
class Words:
    """The words of a slice: byte spans, hashes of word and stem, and n + 1
    positions that part them by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    stems: np.ndarray
    bounds: np.ndarray


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Runs of letters and digits, case folded (ASCII and Latin-1 letters)."""
    data = _FOLD[data]
    upper = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[upper] += 32
    inside = _IN_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hasher = SpanHasher(data, _VALUES)
    stems = hasher.spans(starts, np.minimum(starts + STEM_BYTES, ends)) | _U(1)
    return Words(starts, ends, hasher.spans(starts, ends) & ~_U(1), stems, np.searchsorted(starts, bounds))


def maximal_runs(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs (start, end, total) of a sequence, in order.

    No run can be extended or trimmed to a higher total, and runs do not
    overlap. One pass; each candidate links to the nearest earlier one that
    started from a lower running sum.
    """
    runs: list[list] = []  # start, end, sum before, sum after, link
    total = 0.0
    for i, s in enumerate(scores):
        before, total = total, total + s
        if s <= 0:
            continue
        run = [i, i + 1, before, total, -1]
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][2] >= run[2]:
                j = runs[j][4]
            if j < 0 or runs[j][3] >= run[3]:
                run[4] = j
                runs.append(run)
                break
            run[0], run[2] = runs[j][0], runs[j][2]
            del runs[j:]
    return [(a, b, after - before) for a, b, before, after, _ in runs]


class WordScores:
    """Scores of words and stems met in labelled texts; others score 0 less the charge."""

    def __init__(self, keys: np.ndarray, stems: np.ndarray, toxic: np.ndarray, other: np.ndarray,
                 texts: tuple[float, float], prior: float, doubt: float, charge: float):
        """``toxic[i]`` and ``other[i]``: texts of either label with key ``i``;
        ``stems[i]``: the key of a word's stem, 0 for a stem itself."""
        share = (texts[0] + 1) / (sum(texts) + 2)
        base = np.log(share / (1 - share))

        def odds(centre):  # log-odds, moved towards 0 by ``doubt`` standard errors
            t, o = toxic + prior * share * np.exp(np.minimum(centre, 3)), other + prior * (1 - share)
            value = np.log(t / o) - base
            return np.sign(value) * np.maximum(np.abs(value) - doubt * np.sqrt(1 / t + 1 / o), 0)

        scores = odds(np.zeros(len(keys)))
        stem_at = KeyIndex(keys).find(stems)
        known = (stems > 0) & (stem_at >= 0)
        self.scores = np.where(known, odds(np.where(known, scores[stem_at], 0.0)), scores)
        self.charge = charge
        kept = np.abs(self.scores) > 0.05
        self.index, self.scores = KeyIndex(keys[kept]), self.scores[kept]

    def of(self, words: Words) -> np.ndarray:
        at, stem = self.index.find(words.hashes), self.index.find(words.stems)
        if not len(self.scores):
            return np.full(len(at), -self.charge)
        return np.where(at >= 0, self.scores[at], np.where(stem >= 0, self.scores[stem], 0)) - self.charge

    def runs(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """Each text's maximal runs as (first word, end word, total)."""
        scores, out = self.of(words), []
        sums = np.concatenate([[0], np.cumsum(scores)])
        positive = np.flatnonzero(scores > 0)
        cuts = np.searchsorted(positive, words.bounds)
        for a, b in zip(cuts, cuts[1:]):
            at = positive[a:b]
            if not len(at):
                out.append([])
                continue
            steps = np.zeros(2 * len(at) - 1)  # the words between two positive ones count as one
            steps[::2] = scores[at]
            steps[1::2] = sums[at[1:]] - sums[at[:-1] + 1]
            out.append([(int(at[i // 2]), int(at[(j - 1) // 2]) + 1, s) for i, j, s in maximal_runs(steps.tolist())])
        return out


@dataclass
class ToxicityModel:
    """Word scores, the chance distribution of run totals and the logistic curve."""

    words: WordScores
    rate: float = 1.0  # the extreme-value distribution's lambda
    size: float = 1.0  # and its K
    slope: float = 1.0
    offset: float = 0.0

    def excess(self, runs: list[tuple[int, int, float]], n: int) -> np.ndarray:
        """By how much each run beats the best one expected by chance among ``n`` words."""
        return self.rate * np.array([r[2] for r in runs]) - np.log(max(self.size * n, 1.0))

    def score(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.slope * evidence, -30, 30))))


def _labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(doc_id, text, toxic, fold) of at most ``most`` labelled texts."""
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    chosen = labels.join(chosen_keys(labels, "doc_id", F.lit(0), most), "doc_id")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return rows.join(F.broadcast(chosen), "doc_id").withColumn("fold", fold)


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000, least: int = 3,
                   prior: float = 2.0, doubt: float = 2.0, charge: float = 1.0) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) whose ``labels`` (doc_id, toxic) are known.

    At most ``most`` labelled texts are used, whole. A word counts once a text,
    and only if ``least`` texts have it. Chance and the logistic curve are
    fitted on scores that each text gets from the other folds' words. Raises
    ``NothingToLearn`` without texts of both labels.
    """
    sample = _labelled_sample(docs, labels, most)
    spark = docs.sparkSession

    def count(batches):
        for rows, data, bounds in text_slices(batches, "text"):
            words = split_words(data, bounds)
            of = np.repeat(np.arange(rows.num_rows), np.diff(words.bounds))
            stems = np.where(words.hashes > 0, words.stems, 0)
            pairs = pd.DataFrame({
                "row": np.concatenate([of, of]), "key": np.concatenate([words.hashes, words.stems]).view(np.int64),
                "stem": np.concatenate([stems, np.zeros_like(stems)]).view(np.int64),
            }).drop_duplicates(["row", "key"])
            pairs["toxic"] = rows.column("toxic").to_numpy()[pairs.row]
            pairs["fold"] = rows.column("fold").to_numpy()[pairs.row]
            n = pairs.groupby(["key", "stem", "toxic", "fold"], as_index=False).size()
            yield pa.RecordBatch.from_pandas(n.rename(columns={"size": "n"}), preserve_index=False)

    texts = sample.groupBy("toxic", "fold").count().toPandas()
    if set(texts.toxic) != {0, 1}:
        raise NothingToLearn("learning toxicity needs texts of both labels")
    cells = [(t, f) for t in (1, 0) for f in range(FOLDS)]
    counts = sample.drop("doc_id").mapInArrow(count, "key long, stem long, toxic int, fold int, n long")
    counts = counts.groupBy("key", "stem").agg(*[
        F.sum(F.when((F.col("toxic") == t) & (F.col("fold") == f), F.col("n")).otherwise(0)).cast("int").alias(f"n{t}{f}")
        for t, f in cells
    ], F.sum("n").alias("n")).where(F.col("n") >= least).drop("n").toPandas()
    keys, stems = (counts[c].to_numpy(np.int64).view(_U) for c in ("key", "stem"))
    table = counts[[f"n{t}{f}" for t, f in cells]].to_numpy(float).reshape(-1, 2, FOLDS)
    totals = np.zeros((2, FOLDS))
    totals[1 - texts.toxic, texts.fold] = texts["count"]

    def scores(without: int | None) -> WordScores:
        folds = [f for f in range(FOLDS) if f != without]
        n, of = table[:, :, folds].sum(2), totals[:, folds].sum(1)
        return WordScores(keys, stems, n[:, 0], n[:, 1], tuple(of), prior, doubt, charge)

    shared = spark.sparkContext.broadcast([scores(f) for f in range(FOLDS)])

    def best(batches):
        for rows, data, bounds in text_slices(batches, "text"):
            words, fold = split_words(data, bounds), rows.column("fold").to_numpy()
            runs = [shared.value[f].runs(words) for f in range(FOLDS)]
            own = [[r[2] for r in runs[f][i]] for i, f in enumerate(fold)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("toxic"), pa.array(np.diff(words.bounds)), pa.array(own, pa.list_(pa.float64()))],
                names=["toxic", "words", "runs"],
            )

    seen = sample.drop("doc_id").mapInArrow(best, "toxic int, words long, runs array<double>").toPandas()
    return _calibrated(ToxicityModel(scores(None)), seen)


def _calibrated(model: ToxicityModel, seen: pd.DataFrame) -> ToxicityModel:
    """Fit the chance distribution on the other texts' best runs, then the curve."""
    other = seen[(seen.toxic == 0) & (seen.words > 0)]
    best = np.array([max(r, default=0.0) for r in other.runs])
    length = np.log(other.words.to_numpy(float))
    for _ in range(10):  # moments of best = (log(K n) + noise) / lambda
        spread = np.std(best - length / model.rate) if len(best) else 0
        model.rate = float(np.clip(np.pi / np.sqrt(6) / max(spread, 1e-9), 0.2, 3))
    if len(best):
        model.size = float(np.exp(np.mean(model.rate * best - length) - np.euler_gamma))
    rows = [[(0, 0, s) for s in r] for r in seen.runs]
    x = np.array([np.maximum(model.excess(r, n), 0).sum() for r, n in zip(rows, seen.words)])
    x, y = np.log1p(x), seen.toxic.to_numpy(float)
    w = np.zeros(2)
    features = np.stack([np.ones_like(x), x], 1)
    for _ in range(50):  # Newton steps with a light ridge
        p = 1 / (1 + np.exp(-features @ w))
        slope = features.T @ (y - p) - 0.1 * w
        w += np.linalg.solve((features.T * (p * (1 - p))) @ features + 0.1 * np.eye(2), slope)
        w = np.clip(w, -30, 30)
    model.offset, model.slope = w
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``passages``.

    ``passages`` are the significant runs, each with its byte span and its
    excess over chance. Null and empty texts have none and get the score of no
    evidence. Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def compute(rows, data, bounds):
            words = split_words(data, bounds)
            scores, passages = [], []
            for i, runs in enumerate(model.words.runs(words)):
                excess = model.excess(runs, words.bounds[i + 1] - words.bounds[i])
                scores.append(model.score(np.log1p(np.maximum(excess, 0).sum())))
                passages.append([
                    {"start": int(words.starts[a] - bounds[i]), "end": int(words.ends[b - 1] - bounds[i]), "excess": float(e)}
                    for (a, b, _), e in zip(runs, excess) if e > 0
                ])
            found = pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("excess", pa.float64())])))
            scores = np.array(scores)
            return [scores, (scores >= 0.5).astype(np.int32), found]

        return compute

    passage = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("excess", T.DoubleType())])
    new = {"score": T.DoubleType(), "predicted": T.IntegerType(), "passages": T.ArrayType(passage)}
    return map_texts(docs, text, new, make, drop=drop)
