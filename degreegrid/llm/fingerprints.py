"""Document fingerprints by winnowing.

Every k-gram of code points is hashed by rolling; of each window of consecutive
hashes the smallest is chosen, the rightmost one on ties. Two texts that share a
run of ``GRAM + WINDOW - 1`` code points therefore share a chosen hash. Chosen
positions are kept, so that a shared hash points at the shared passage.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.runtime import reliable_checkpoint

GRAM = 16
WINDOW = 8

_BASE = 0x100000001B3
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(2**32 - 1)


def _doubled(values: np.ndarray, width: int, join) -> np.ndarray:
    """Fold every run of ``width`` (a power of two) values by joining runs of half the length."""
    size = 1
    while size < width:
        values = join(values[:-size], values[size:], size)
        size *= 2
    return values


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Chosen 32-bit hashes and their positions, in text order.

    A text shorter than one k-gram is hashed whole; an empty text has no hashes.
    """
    if not text:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(points) < GRAM:
        points = np.concatenate([points, np.full(GRAM - len(points), 0x110000, np.uint64)])
    grams = _doubled(points, GRAM, lambda a, b, size: a * np.uint64(pow(_BASE, size, 2**64)) + b)
    grams = (grams ^ (grams >> np.uint64(29))) * _MIX
    # The position counts down in the low half: among equal hashes the rightmost is smallest.
    ranked = (grams & ~_LOW) | (_LOW - np.arange(len(grams), dtype=np.uint64))
    if len(ranked) >= WINDOW:
        ranked = _doubled(ranked, WINDOW, lambda a, b, size: np.minimum(a, b))
        chosen = ranked[np.concatenate([[True], ranked[1:] != ranked[:-1]])]
    else:
        chosen = ranked.min(keepdims=True)
    return (chosen >> np.uint64(32)).astype(np.uint32), (_LOW - (chosen & _LOW)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two hash sets (intersection over union); two empty ones are alike."""
    if len(a) == 0 or len(b) == 0:
        return float(len(a) == len(b))
    both = len(np.intersect1d(a, b))
    return both / (len(np.unique(a)) + len(np.unique(b)) - both)


def fingerprint(hashes: np.ndarray) -> str:
    """Base64 of the distinct chosen hashes in ascending order, four bytes each with the highest first."""
    return base64.b64encode(np.unique(hashes).astype(">u4").tobytes()).decode()


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``hashes`` and ``positions`` (arrays) to every row; a null text counts as empty."""

    @F.pandas_udf("hashes array<long>, positions array<long>")
    def choose(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [winnow(t or "") for t in batch]
            yield pd.DataFrame({"hashes": [h.astype(np.int64) for h, _ in found], "positions": [p for _, p in found]})

    added = docs.withColumn("__chosen", choose(F.col(text)))
    return added.withColumns({"hashes": F.col("__chosen.hashes"), "positions": F.col("__chosen.positions")}).drop("__chosen")


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Rows of ``(doc_id, text)`` dealt into id ranges, each followed by a copy of the next range's first row.

    Partitions come sorted, and the copy (``guard``) comes last, so that a task meets
    every row's successor without a global sort in one task. The last range is
    followed by the first row of all. Rows with equal ids follow each other by text
    hash; null ids come first.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "tie").alias("place")
    quantiles = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(docs.approxQuantile("doc_id", quantiles, 0.1 / ranges))) if quantiles else []
    bucket = F.lit(0)
    if cuts:
        bounds = F.array(*[F.lit(int(c)) for c in cuts])
        bucket = F.coalesce(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))), F.lit(0))
    rows = rows.select("doc_id", "text", order, bucket.alias("bucket"))
    heads = rows.groupBy("bucket").agg(F.min("place").alias("place")).orderBy("bucket").collect()
    if not heads:
        return rows.select("bucket", "doc_id", "text", "place", F.lit(False).alias("guard"))
    follows = [(h.bucket, heads[i - 1].bucket) for i, h in enumerate(heads)]
    spark = docs.sparkSession
    firsts = spark.createDataFrame(
        [(b, prior, h.place.known, h.place.doc_id, h.place.tie) for (b, prior), h in zip(follows, heads, strict=True)],
        "bucket int, prior int, known boolean, id long, tie long",
    )
    same = (rows.bucket == firsts.bucket) & (rows.place.tie == firsts.tie) & rows.place.doc_id.eqNullSafe(firsts.id)
    guards = rows.join(F.broadcast(firsts), same).select(firsts.prior.alias("bucket"), "doc_id", "text", "place")
    guards = reliable_checkpoint(guards.dropDuplicates(["bucket"]))
    both = rows.select("bucket", "doc_id", "text", "place", F.lit(False).alias("guard")).unionAll(
        guards.select("bucket", "doc_id", "text", "place", F.lit(True).alias("guard"))
    )
    return both.repartition(len(heads), "bucket").sortWithinPartitions("bucket", "guard", "place")


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half (rounded down) replaced by as many first code points of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    previous = None
    for batch in batches:
        out = []
        for doc_id, text, guard in zip(batch["doc_id"], batch["text"], batch["guard"], strict=True):
            hashes = winnow(text)[0]
            if previous is not None:
                before, own, own_hashes = previous
                edited = edited_text(own, text)
                edited_hashes = winnow(edited)[0]
                digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                out.append(
                    (before, len(own), digest, fingerprint(own_hashes), fingerprint(edited_hashes),
                     likeness(own_hashes, edited_hashes), likeness(own_hashes, hashes))
                )
            previous = None if guard else (doc_id, text, hashes)
        frame = pd.DataFrame(out, columns=columns)
        frame["doc_id"] = frame["doc_id"].astype("Int64")
        yield frame


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare it with that text and the next document.

    Documents follow each other by ascending id, the last one by the first; a
    document that is alone follows itself. Null texts count as empty.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next(docs, ranges).select("doc_id", "text", "guard")
    return rows.mapInPandas(
        _compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
