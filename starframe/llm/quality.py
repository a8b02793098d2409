"""Document quality from preference pairs (Bradley-Terry).

Each text is described by a few measures of its make-up and by its words. A
document marked good is preferred to one marked bad; the chance of that is the
logistic of the difference of their scores. First every word gets a weight, so
that a text's mean weight tells what it is about; then that mean and the
measures are weighted together. All weights minimise the logistic loss over
pairs, and the score that splits good from bad is a quantile of the training
scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes counted as one measure each: capitals, small letters, digits, white space, sentence marks, other ASCII marks, non-ASCII.
CLASSES = np.full(256, 5, np.int64)
for _class, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t\n\r\x0b\x0c", b".,;:?'\"()-", (), range(128, 256))):
    CLASSES[list(_bytes)] = _class
N_MEASURES = 16
#: Words are told apart by a hash of so many values.
WORD_HASHES = 1 << 15
#: One labelled text in so many teaches the word weights; the others, unseen by those, teach the rest.
WORD_TEXTS = 4


def measures(text: str | None) -> np.ndarray:
    """Shares of character classes, word lengths, repetition and length of a whole text; zeros for an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return np.zeros(N_MEASURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.bincount(CLASSES, counts, 7) / len(data)
    n = len(words)
    distinct = len(set(words)) / n
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    capital = sum(map(bytes.isupper, words)) / n
    marks = counts[list(b"!|")] / n
    letters = (shares[0] + shares[1] + shares[6]) * len(data) / n
    return np.array([*shares, distinct, again, capital, *np.minimum(marks, 2), min(letters, 30) / 10,
                     np.log1p(n) / 10, distinct * np.log1p(n) / 10, 1.0])


def word_hashes(text: str | None) -> np.ndarray:
    """The hashes of all words of a text in small letters."""
    return np.fromiter(map(zlib.crc32, (text or "").lower().encode("utf-8", "surrogatepass").split()), np.uint32).view(np.int32) & (WORD_HASHES - 1)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised measures and their squares, the score from which a text is good, and word weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    word_weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; good from 0.5 on."""
        return 1 / (1 + np.exp(np.clip(self.threshold - _terms(rows, self.mean, self.scale) @ self.weights, -50, 50)))

    def score_column(self, text: Column) -> Column:
        @F.pandas_udf("double")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.scores(np.array([described(t, self.word_weights) for t in texts]).reshape(-1, N_MEASURES + 1)))

        return of(text)


def _terms(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    standard = np.clip((rows - mean) / scale, -5, 5)
    return np.hstack([standard, standard ** 2])


def described(text: str | None, word_weights: np.ndarray) -> np.ndarray:
    """The measures of a text and the mean weight of its words."""
    words = word_hashes(text)
    return np.append(measures(text), word_weights[words].mean() if len(words) else 0.0)


def fit_words(good: list[np.ndarray], bad: list[np.ndarray], pairs: int = 50_000, steps: int = 40, ridge: float = 1e-4) -> np.ndarray:
    """A weight for every word hash, such that good texts have the higher mean weight."""
    weights, squares, draw = np.zeros(WORD_HASHES), np.full(WORD_HASHES, 1e-12), np.random.default_rng(0)
    if not good or not bad:
        return weights
    texts = good + bad
    lengths = np.maximum([len(t) for t in texts], 1)
    words, of = np.concatenate(texts), np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    for _ in range(steps):
        scores = np.bincount(of, weights[words], len(texts)) / lengths
        better, worse = draw.integers(len(good), size=pairs), len(good) + draw.integers(len(bad), size=pairs)
        lost = 1 / (1 + np.exp(np.clip(scores[better] - scores[worse], -50, 50)))
        pull = np.bincount(better, lost, len(texts)) - np.bincount(worse, lost, len(texts))
        slope = np.bincount(words, (pull / lengths)[of], WORD_HASHES) / pairs - ridge * weights
        squares += slope ** 2
        weights += slope / np.sqrt(squares)
    return weights


def fit_texts(good: list[str | None], bad: list[str | None]) -> QualityModel:
    """Learn word weights from every fourth good and bad text, and from the others how much words and measures count."""
    word_weights = fit_words(*([word_hashes(t) for t in texts[::WORD_TEXTS]] for texts in (good, bad)))
    return fit_pairwise(*(np.array([described(t, word_weights) for i, t in enumerate(texts) if i % WORD_TEXTS]).reshape(-1, N_MEASURES + 1)
                          for texts in (good, bad)), word_weights)


def fit_pairwise(good: np.ndarray, bad: np.ndarray, word_weights: np.ndarray, pairs: int = 200_000, ridge: float = 1e-3) -> QualityModel:
    """Fit on the descriptions of good and bad texts; without texts of both kinds every text scores 0.5."""
    if not len(good) or not len(bad):
        n = N_MEASURES + 1
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(2 * n), 0.0, word_weights)
    rows = np.vstack([good, bad])
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    good, bad = _terms(good, mean, scale), _terms(bad, mean, scale)
    draw = np.random.default_rng(0)
    differences = good[draw.integers(len(good), size=pairs)] - bad[draw.integers(len(bad), size=pairs)]
    weights = np.zeros(differences.shape[1])
    for _ in range(30):  # Newton steps on the ridge-regularised logistic loss
        lost = 1 / (1 + np.exp(np.clip(differences @ weights, -50, 50)))
        slope = differences.T @ lost / pairs - ridge * weights
        curve = (differences * (lost * (1 - lost))[:, None]).T @ differences / pairs + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    high, low = good @ weights, bad @ weights
    levels = np.quantile(np.concatenate([high, low]), np.linspace(0, 1, 2001))
    # Both kinds weigh the same, whatever their numbers in the sample.
    right = [(high >= level).mean() + (low < level).mean() for level in levels]
    best = np.flatnonzero(np.isclose(right, max(right)))
    return QualityModel(mean, scale, weights, float(levels[best].mean()), word_weights)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", rows_per_label: int = 10_000) -> QualityModel:
    """Learn from the texts whose id ``labels`` marks 1 (good) or 0 (bad).

    At most ``rows_per_label`` labels of each kind are used, chosen by the hash
    of their ids. Labels with a null id, other values, or no document are ignored.
    """
    def chosen(value: int) -> DataFrame:
        marked = labels.where(F.col(label_col) == value).select(F.col(id_col).alias("labelled")).distinct().dropna()
        return marked.orderBy(F.xxhash64("labelled"), "labelled").limit(rows_per_label).withColumn("label", F.lit(value))

    sample = chosen(1).union(chosen(0))

    teaches_words = F.pmod(F.xxhash64("labelled", F.lit(1)), F.lit(WORD_TEXTS)) == 0

    def learned(rows: DataFrame, described_by) -> list[list[np.ndarray]]:
        """What ``described_by`` gives for the texts of the sampled rows, good and bad ones."""
        @F.pandas_udf("array<double>")
        def values(texts: pd.Series) -> pd.Series:
            return texts.map(described_by, na_action=None)

        found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                 .join(F.broadcast(rows), F.col("id") == F.col("labelled"))  # bounded by rows_per_label
                 .select("label", values("text").alias("d")).toPandas())
        return [found.d[found.label == label].tolist() for label in (1, 0)]

    words = learned(sample.where(teaches_words), word_hashes)
    word_weights = fit_words(*([np.array(w, np.int32) for w in kind] for kind in words))
    rows = learned(sample.where(~teaches_words), lambda text: described(text, word_weights))
    return fit_pairwise(*(np.array(kind).reshape(-1, N_MEASURES + 1) for kind in rows), word_weights)
