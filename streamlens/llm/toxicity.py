"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only positive examples are trusted. The risk of calling a text toxic is estimated on unlabelled text
and corrected for the toxic share hidden in it (the class prior); a correction that would turn the
estimate negative is undone (non-negative positive-unlabelled learning), which stops over-fitting.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.common import id_and_text

#: Most confirmed toxic texts that are learned from, and about how many unlabelled ones the gradient steps read.
MAX_TOXIC = 4_000
UNLABELLED = 12_000

FEATURES = 1 << 20
_LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> set[int]:
    """Hashed features of a word: itself and its first 4, 5 and 6 letters, which catch inflected forms."""
    forms = {word + " "} | {word[:n] for n in (4, 5, 6) if len(word) > n}
    return {zlib.crc32(f.encode()) % FEATURES for f in forms}


def text_words(text: str) -> set[str]:
    return set(_LETTERS.findall(text.lower()))


@dataclass
class Classifier:
    """A linear model over the distinct words of a text."""

    bias: float = -1.0
    weights: dict[int, float] = field(default_factory=dict)

    def score(self, text: str, known: dict[str, float]) -> float:
        """Probability-like score from 0 to 1; ``known`` remembers what each word adds."""
        total = self.bias
        for word in text_words(text):
            if word not in known:
                known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
            total += known[word]
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def telling_features(in_toxic: np.ndarray, n_toxic: int, in_all: np.ndarray, n_all: int) -> np.ndarray:
    """The features that are clearly more frequent in toxic texts than in all, given how many texts have each."""
    expected = in_all * (n_toxic / max(1, n_all))
    return np.flatnonzero(
        (in_toxic >= min(3, max(1, n_toxic))) & (in_toxic - expected > 3 * np.sqrt(expected + 1)) & (in_toxic > 2 * expected)
    )


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], used: np.ndarray, prior: float, steps: int = 200) -> Classifier:
    """Fit on the feature ids of each text; ``prior`` is the toxic share of unlabelled texts.

    Only the features in ``used`` get a weight. Without any, every text scores below one half.
    """
    if not toxic or not unlabelled or not len(used):
        return Classifier()
    column = np.full(FEATURES, -1, np.int32)
    column[used] = np.arange(len(used))
    p, u = (_Examples(texts, column, len(used)) for texts in (toxic, unlabelled))

    # Adam on the logistic loss; the last parameter is the bias.
    theta, mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        toxic_margin, margin = p.margins(theta), u.margins(theta)
        clean_risk = np.logaddexp(0, margin).mean() - prior * np.logaddexp(0, toxic_margin).mean()
        clean_gradient = u.gradient(_sigmoid(margin)) - prior * p.gradient(_sigmoid(toxic_margin))
        if clean_risk >= 0:
            gradient = clean_gradient - prior * p.gradient(_sigmoid(-toxic_margin))
        else:
            gradient = -clean_gradient
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    theta[-1] -= _cutoff(p.margins(theta), u.margins(theta), prior)
    return Classifier(float(theta[-1]), dict(zip(used.tolist(), theta[:-1].tolist())))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class _Examples:
    """The used features of a list of texts as a sparse 0-1 matrix."""

    def __init__(self, texts: list[np.ndarray], column: np.ndarray, width: int):
        rows = [c[c >= 0] for c in (column[t] for t in texts)]
        self.columns = np.concatenate(rows)
        self.rows = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.n, self.width = len(rows), width

    def margins(self, theta: np.ndarray) -> np.ndarray:
        return theta[-1] + np.bincount(self.rows, theta[self.columns], self.n)

    def gradient(self, slope: np.ndarray) -> np.ndarray:
        """Of the mean loss, given each text's slope."""
        return np.append(np.bincount(self.columns, slope[self.rows], self.width), slope.sum()) / self.n


def _cutoff(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The margin that best separates the classes by the same corrected risk, counting errors."""
    steps = np.unique(np.concatenate([toxic, unlabelled]))
    between = (steps[1:] + steps[:-1]) / 2 if len(steps) > 1 else steps
    caught = 1 - np.searchsorted(np.sort(toxic), between) / len(toxic)
    flagged = 1 - np.searchsorted(np.sort(unlabelled), between) / len(unlabelled)
    risk = prior * (1 - caught) + np.maximum(0, flagged - prior * caught)
    best = between[risk <= risk.min() + 0.002 * prior]
    return float((best[0] + best[-1]) / 2)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The distinct feature ids of each text, sorted, batch by batch."""
    known: dict[str, set[int]] = {}
    for batch in batches:
        found = []
        for text in batch.column(0):
            ids: set[int] = set()
            for word in text_words(text.as_py()):
                if word not in known:
                    known[word] = word_features(word)
                ids |= known[word]
            found.append(np.sort(np.fromiter(ids, "<i4", len(ids))))
            if len(known) > 200_000:
                known.clear()
        yield found


def _feature_lists(texts: DataFrame) -> list[np.ndarray]:
    """The feature ids of each text of a bounded table, in an order that doesn't depend on its partitions."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _features(batches):
            yield pa.RecordBatch.from_arrays([pa.array([f.tobytes() for f in found], pa.binary())], ["features"])

    packed = sorted(bytes(r.features) for r in texts.mapInArrow(run, "features binary").toLocalIterator())
    return [np.frombuffer(p, "<i4") for p in packed]


def _count_features(texts: DataFrame) -> np.ndarray:
    """In how many of all texts each feature occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES, np.int64)
        for found in _features(batches):
            for at in range(0, len(found), 500):
                counts += np.bincount(np.concatenate(found[at : at + 500]), minlength=FEATURES)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["feature", "n"])

    # At most one row per feature reaches the driver, whatever the number of texts.
    counted = texts.mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(FEATURES)
    total[counted["feature"].to_numpy()] = counted["n"].to_numpy()
    return total


def train(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC,
    unlabelled: int = UNLABELLED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Classifier:
    """Fit a classifier on ``docs``, of which the ids in ``toxic_ids`` (one column) are confirmed toxic.

    All of ``docs`` counts as unlabelled, and the features are chosen by their counts over all of it. At most
    ``max_toxic`` confirmed ids are used. The gradient steps read the texts whose id has a hash below a threshold,
    about ``unlabelled`` of them. The same tables give the same model, however they are partitioned.

    A null text counts as empty; a null id is never confirmed nor read by the gradient steps. Repeated rows count
    each time. Without documents or confirmed ids every text scores below one half.
    """
    texts = id_and_text(docs, id_col, text_col)
    order = F.xxhash64("doc_id")
    chosen = toxic_ids.toDF("doc_id").distinct().orderBy(order, "doc_id").limit(max_toxic)
    toxic = _feature_lists(texts.join(F.broadcast(chosen), "doc_id").select("text"))
    if not toxic:
        return Classifier()
    total = texts.count()
    in_toxic = np.bincount(np.concatenate(toxic), minlength=FEATURES)
    used = telling_features(in_toxic, len(toxic), _count_features(texts.select("text")), total)
    below = int(min(1.0, unlabelled / max(1, total)) * (1 << 30))
    picked = texts.where(F.col("doc_id").isNotNull() & (order.bitwiseAND((1 << 30) - 1) < below))
    return fit(toxic, _feature_lists(picked.select("text")), used, prior)


def toxicity(text: Column, model: Classifier, docs: DataFrame) -> Column:
    """Scores from 0 to 1 of a text column of ``docs``; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer, known = Classifier(*shared.value), {}
        for texts in batches:
            yield pd.Series([scorer.score(t, known) for t in texts], dtype="float64")
            if len(known) > 1_000_000:
                known.clear()

    return score(F.coalesce(text.cast("string"), F.lit("")))
