"""Text quality by Naive Bayes support vectors.

A text's features are indicators of its byte n-grams (one to four bytes) and of
repeated neighbouring words. Each indicator is scaled by the log-count ratio of
the two classes, and a linear hinge-loss model is fitted on the scaled features
by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.llm.labelled import calibrate, labelled_sample, sigmoid

BUCKETS = 1 << 18
REPEATS = 8


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float


class Indicators:
    """Distinct n-gram buckets of a text."""

    def __init__(self) -> None:
        self.seen = np.zeros(BUCKETS + REPEATS, dtype=bool)

    def of(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
        gram = data
        for n in range(1, 5):
            if n > 1:
                if len(data) < n:
                    break
                gram = (gram[:-1] << np.uint32(8)) | data[n - 1 :]
            mixed = (gram + np.uint32(n * 0x51ED27)) * np.uint32(0x9E3779B1)
            self.seen[(mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(14)] = True
        words = text.split()
        again = sum(map(eq, words, words[1:]))
        if again:
            share = min(int(again * REPEATS / len(words)), REPEATS - 1)
            self.seen[BUCKETS : BUCKETS + share + 1] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: float = 1.0, epochs: int = 20):
    """Linear hinge-loss weights by dual coordinate descent over rows scaled to unit length; returns weights and bias."""
    w, bias, alpha = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    sign = np.where(y == 1, 1.0, -1.0)
    limit = cost * len(y) / 2 / np.where(y == 1, max((y == 1).sum(), 1), max((y == 0).sum(), 1))
    values = [scale[r] / max(np.linalg.norm(scale[r]), 1e-9) for r in rows]
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            r, v = rows[i], values[i]
            gradient = sign[i] * (w[r] @ v + bias) - 1
            new = min(max(alpha[i] - gradient / 2.0, 0.0), limit[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                w[r] += step * v
                bias += step
                alpha[i] = new
    return w, bias


def _margins(rows: list[np.ndarray], scale: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    return np.array([weights[r] @ scale[r] / max(np.linalg.norm(scale[r]), 1e-9) + bias for r in rows])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000) -> QualityModel:
    """Fit on at most ``per_class`` labelled texts of each class; a fifth of them only sets the threshold."""
    texts, y = labelled_sample(docs, labels, label, per_class)
    indicators = Indicators()
    rows = [indicators.of(t) for t in texts]
    held = np.arange(len(y)) % 5 == 0
    counts = {k: np.ones(BUCKETS + REPEATS) for k in (0, 1)}
    for r, label_value, out in zip(rows, y, held, strict=True):
        if not out:
            counts[int(label_value)][r] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    fit = [i for i in range(len(y)) if not held[i]]
    w, bias = fit_hinge([rows[i] for i in fit], ratio, y[fit])
    test = [i for i in range(len(y)) if held[i]]
    slope, offset = calibrate(_margins([rows[i] for i in test], ratio, w, bias), y[test])
    return QualityModel(np.stack([w, ratio]).astype(np.float32), bias, slope, offset)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row; a null text counts as empty.

    A column ``score`` that the input already has is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        indicators, (w, ratio) = Indicators(), model.weights.astype(np.float64)
        for batch in batches:
            margins = _margins([indicators.of(t or "") for t in batch], ratio, w, model.bias)
            yield pd.Series(sigmoid(model.slope * margins + model.offset), dtype="float64")

    return docs.withColumn("score", score(F.col(text)))
