"""Hard negatives for contrastive training, by a vertical scan of the vectors.

Vectors are cut into blocks whose dimensions lie in columns of their own. An anchor
reads them in the order of its own largest components. After every few dimensions
the smallest and largest values of the unread columns bound what each row can still
gain, and rows that can no longer be among the wanted ones leave the candidate
bitmap. The rows that stay to the end have exact scores.

One scan finds each anchor's positives, the best rows of its own label. A second one
finds, for every positive, the best rows of other labels whose score lies in a window
below the positive's. Anchors are dealt in batches, and every batch meets every block
in one task, so that no task holds more than a block and a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from degreegrid.runtime import reliable_checkpoint

SCALE = 256
BLOCK_ROWS = 16_384
BATCH_ANCHORS = 16_384
# Dimensions read between two looks at the bounds.
STEP = 8
LARGEST_EXACT = 2**53


def scaled_vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)`` with whole components ``floor(256 * x)`` for every usable row.

    Rows with a null id, label or vector, or with a null or non-finite component, are left
    out. Of rows with one id the smallest by label, then vector, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    usable = usable.where(F.coalesce(finite, F.lit(False)))
    row = F.struct(F.col("label").cast("int").alias("label"), whole.alias("vector"))
    return usable.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.label", "row.vector")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as columns, one row of the result a dimension; shorter vectors end in zeros."""
    out = np.zeros((width, len(vectors)))
    for i, v in enumerate(vectors):
        out[: len(v), i] = v
    return out


class Block:
    """Rows of one block by label, their dimensions in columns."""

    def __init__(self, rows: pd.DataFrame, width: int):
        rows = rows.sort_values(["label", "vec_id"])
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.columns = _matrix(rows["vector"], width)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        """Rows of ``alive`` that ``keep(least, most)`` never drops, with their exact scores.

        ``least`` and ``most`` bound the final score of every remaining row.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor[order] * self.low[order], anchor[order] * self.high[order]])
        rest_low = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0.0)
        rest_high = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0.0)
        score = np.zeros(len(alive))
        for start in range(0, len(order), STEP):
            dims = order[start : start + STEP]
            if len(alive) == len(self.ids):
                score += anchor[dims] @ self.columns[dims]
            else:
                score += anchor[dims] @ self.columns[dims[:, None], alive]
            read = start + len(dims)
            kept = keep(score + rest_low[read], score + rest_high[read])
            if not kept.all():
                alive, score = alive[kept], score[kept]
            if not len(alive):
                break
        return alive, score

    def best(self, rows: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
        """Places of the first ``k`` rows by score, ties by smaller id."""
        return np.lexsort((self.ids[rows], -score))[:k]


def _kth(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _positives(block: Block, anchors: pd.DataFrame, width: int, k: int) -> Iterator[tuple]:
    queries = _matrix(anchors["vector"], width).T
    for anchor_id, label, query in zip(anchors["vec_id"], anchors["label"], queries):
        own = np.flatnonzero((block.labels == label) & (block.ids != anchor_id))
        rows, score = block.scan(query, own, lambda least, most: most >= _kth(least, k))
        for i in block.best(rows, score, k):
            yield anchor_id, block.ids[rows[i]], int(score[i])


def _negatives(block: Block, anchors: pd.DataFrame, width: int, k: int) -> Iterator[tuple]:
    queries = _matrix(anchors["vector"], width).T
    for anchor_id, label, query, windows in zip(anchors["vec_id"], anchors["label"], queries, anchors["windows"]):
        spans = [(w["positive_id"], w["positive_score"], w["low"], w["high"]) for w in windows]

        def keep(least: np.ndarray, most: np.ndarray, spans=spans) -> np.ndarray:
            kept = np.zeros(len(least), bool)
            for _, _, low, high in spans:
                # Rows already sure to lie in the window; the k-th of them is a bar for all others.
                bar = max(low, _kth(least[(least >= low) & (most <= high)], k))
                kept |= (most >= bar) & (least <= high)
            return kept

        rows, score = block.scan(query, np.flatnonzero(block.labels != label), keep)
        for positive_id, positive_score, low, high in spans:
            inside = np.flatnonzero((score >= low) & (score <= high))
            for i in inside[block.best(rows[inside], score[inside], k)]:
                yield anchor_id, positive_id, positive_score, block.ids[rows[i]], int(score[i])


def _meet(rows: DataFrame, anchors: DataFrame, find, schema: str, width: int, k: int) -> DataFrame:
    """``find(block, anchors, width, k)`` for every block of rows and batch of anchors."""
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    batches = -(-anchors.count() // BATCH_ANCHORS) or 1
    names = [f.split()[0] for f in schema.split(", ")]

    def task(block_rows: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        found = find(Block(block_rows, width), batch, width, k) if len(block_rows) and len(batch) else ()
        return pd.DataFrame(list(found), columns=names)

    def place(part: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(part)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = rows.select("*", place("block", blocks).alias("block"), every(batches).alias("batch"))
    right = anchors.select("*", place("batch", batches).alias("batch"), every(blocks).alias("block"))
    return left.groupBy("block", "batch").cogroup(right.groupBy("block", "batch")).applyInPandas(task, schema)


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``table`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    ``is_anchor`` is a condition on ``vec_id`` or ``label``. Scores are inner products of
    the scaled vectors; higher ones come first, ties by smaller id. An anchor's positives
    are its first ``positives`` other rows of the same label. For each of them the first
    ``negatives`` rows of other labels are returned whose score is ``low_percent`` to
    ``high_percent`` of the positive's. A negative positive score has an empty window.

    Unusable and repeated rows are treated as in ``scaled_vectors``; of vectors with
    different lengths the shorter ones end in zeros. An empty table gives no rows. Components
    so large that scores could pass 2**53 raise a ``ValueError``, as they would not be exact.
    """
    vectors = reliable_checkpoint(scaled_vectors(table))
    sizes = vectors.agg(
        F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))))
    ).first()
    width, largest = sizes[0] or 0, sizes[1] or 0.0
    if width * largest * largest >= LARGEST_EXACT:
        raise ValueError(f"components of up to {largest:g} are too large for exact scores")

    anchors = vectors.where(is_anchor)
    found = _meet(vectors, anchors, _positives, "anchor_id long, positive_id long, positive_score long", width, positives)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    score = F.col("positive_score")
    low = F.ceil(score * low_percent / F.lit(100)).alias("low")
    high = F.floor(score * high_percent / F.lit(100)).alias("high")
    windows = found.where(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score", low, high)).alias("windows")
    )
    windows = reliable_checkpoint(anchors.join(windows, "vec_id"))
    found = _meet(
        vectors, windows, _negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", width, negatives,
    )
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
