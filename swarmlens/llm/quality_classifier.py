"""A quality classifier from supervised subword embeddings.

Each word and each run of 3 or 5 bytes inside a word is hashed to a vector, and
one more vector stands for a word that follows itself. A document is the mean of its vectors, and a softmax layer turns that into the
chance of each label. Vectors and layer are trained together by stochastic
gradient descent in numpy, on a bounded sample of labelled documents. All
documents are then scored where they lie. Nothing but the text enters a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 17
DIMENSIONS = 8
#: The most labelled documents that a model is trained on, taken by the hash of their doc_id.
TRAINING_DOCUMENTS = 3_000
EPOCHS = 4
RATE = 4.0

_RUNS = (3, 5)
_AGAIN = np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS = np.cumprod(np.full(256, 0x01000193, np.uint64), dtype=np.uint64)


def features(text: str | None) -> np.ndarray:
    """Feature numbers of all words and in-word byte runs of the text, and of words said twice in a row; repeats included."""
    raw = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    if not len(raw):
        return np.zeros(0, np.int64)
    space = _SPACE[raw]
    value = raw.astype(np.uint64) + np.uint64(1)
    spaces = np.concatenate([[0], np.cumsum(space)])
    found = []
    for size in _RUNS:
        if len(raw) >= size:
            runs = sum(value[k : len(raw) - size + 1 + k] * _POWERS[k + size] for k in range(size))
            found.append(runs[spaces[size:] == spaces[:-size]])
    begins = ~space & np.concatenate([[True], space[:-1]])
    starts, at = np.flatnonzero(begins), np.arange(len(raw))
    if len(starts):
        place = at - np.maximum.accumulate(np.where(begins, at, 0))
        own = np.add.reduceat(np.where(space, 0, value * _POWERS[place % 256]), starts)
        found += [own, np.full(np.count_nonzero(own[1:] == own[:-1]), _AGAIN)]
    if not found:
        return np.zeros(0, np.int64)
    mixed = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - 17)).astype(np.int64)


@dataclass
class Model:
    """What a feature adds to the log-odds of label 1, and where they start."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Chance of label 1, from 0 to 1; a text without features gets the start value."""
        found = features(text)
        odds = self.bias + (float(self.weights[found].mean()) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -60, 60))))


def train(texts: list[str | None], labels: list[int], epochs: int = EPOCHS, rate: float = RATE, seed: int = 0) -> Model:
    """Fit vectors and softmax layer to labels 0 and 1; reruns give the same model."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (FEATURES, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    counted = []
    for text, label in zip(texts, labels, strict=True):
        own, n = np.unique(features(text), return_counts=True)
        counted.append((own, (n / max(n.sum(), 1)).astype(np.float32), int(label)))
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for k in random.permutation(len(counted)):
            own, share, label = counted[k]
            rows = vectors[own]
            mean = share @ rows
            chances = np.exp((out := mean @ layer + bias) - out.max())
            error = chances / chances.sum()
            error[label] -= 1
            vectors[own] = rows - step * share[:, None] * (layer @ error)
            layer -= step * 0.1 * np.outer(mean, error)
            bias -= step * 0.01 * error
    return Model((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Train on documents with a label: `labels` has doc_id and label (0 or 1), null labels left out.

    Only the texts of at most `most` labelled documents come to the driver.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.assign(text=rows["text"].fillna("")).sort_values(["doc_id", "label", "text"]).head(most)
    return train(rows["text"].tolist(), rows["label"].tolist())


def scores(docs: DataFrame, model: Model, text: Column) -> Column:
    """Chance of label 1 for each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return of_texts(text)
