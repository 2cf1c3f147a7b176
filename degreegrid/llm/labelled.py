"""Bounded labelled samples for training, and calibration of classifier margins."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECISION_AT = 0.3
T = TypeVar("T")


def fold(key: str, parts: int) -> Column:
    """Stable fold of a row: crc32 of its key as text, modulo ``parts`` (a null key counts as empty text)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % parts


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(doc_id, text, y)`` of at most ``per_class`` whole texts of each class (0 and 1), picked by a hash of their id.

    Labels other than 0 and 1 are ignored; an id labelled both ways counts as 1.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.where("y = 1").orderBy(*order).limit(per_class)
    picked = picked.unionAll(known.where("y = 0").orderBy(*order).limit(per_class))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], np.ndarray]:
    """Texts and classes of :func:`labelled_rows`, by id.

    The sample is the only thing that reaches Spark's driver, and ``per_class``
    bounds it at any corpus size.
    """
    texts, y = [], []
    for row in labelled_rows(docs, labels, label, per_class).orderBy("doc_id").select("text", "y").toLocalIterator():
        texts.append(row.text)
        y.append(row.y)
    return texts, np.array(y, dtype=np.int8)


def fit_in_task(rows: DataFrame, fit: Callable[[list[str], np.ndarray], T]) -> T:
    """``fit(texts, classes)`` of a bounded sample, run in one task; only the fitted model reaches Spark's driver."""

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, y = [], []
        for batch in batches:
            texts.extend(batch.text)
            y.extend(batch.y)
        yield pd.DataFrame({"model": [pickle.dumps(fit(texts, np.array(y, dtype=np.int8)))]})

    ordered = rows.repartition(1).sortWithinPartitions("doc_id").select("text", "y")
    fitted = ordered.mapInPandas(train, "model binary").first()
    # Without any row there may be no task.
    return pickle.loads(fitted.model) if fitted else fit([], np.array([], dtype=np.int8))


def calibrate(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a sigmoid that puts the best cut between the classes at ``DECISION_AT``.

    The cut has the largest sum of both classes' hit rates; between equal cuts
    the middle one is taken. With one class only, every score is that class's.
    """
    logit = float(np.log(DECISION_AT / (1 - DECISION_AT)))
    if len(y) == 0 or y.min() == y.max():
        return 0.0, 3.0 if len(y) and y[0] == 1 else -3.0
    values = np.unique(margins)
    cuts = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    ones, zeros = np.sort(margins[y == 1]), np.sort(margins[y == 0])
    caught = 1 - np.searchsorted(ones, cuts) / len(ones)
    spared = np.searchsorted(zeros, cuts) / len(zeros)
    best = np.flatnonzero(caught + spared >= (caught + spared).max() - 1e-12)
    cut = float(cuts[best[len(best) // 2]])
    spread = float(np.mean(np.abs(margins - cut))) or 1.0
    slope = 3.0 / spread
    return slope, logit - slope * cut


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
