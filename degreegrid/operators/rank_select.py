"""Exact order statistics of a BIGINT column without gathering its values.

``percentile_disc`` keeps one buffer entry per distinct value and merges all of
them in one task; a sort-and-limit merges ``k`` rows from every partition in
one task. Neither is bounded when the column has as many distinct values as
there are vertices. Radix selection is: each value is read as an unsigned
64-bit key, and the key of the wanted rank is fixed 16 bits at a time. Every
pass groups only the rows that still share the fixed prefix by their next 16
bits, so at most 65,536 ``(bucket, count)`` rows reach the Spark driver per
pass, and at most four passes follow one ``count/min/max`` pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SIGN = 1 << 63
_CHUNK = 16


@dataclass(frozen=True)
class RankedValue:
    """The value at a rank; how many values lie strictly below it, equal it, and are non-null in all."""

    value: int
    below: int
    equal: int
    total: int


def _unsigned(col: F.Column) -> F.Column:
    """The bit pattern whose unsigned order is the signed order of ``col``."""
    return col.bitwiseXOR(F.lit(-_SIGN))


def _head(df: DataFrame, column: str) -> tuple[DataFrame, int, int | None, int | None]:
    vals = df.where(F.col(column).isNotNull()).select(F.col(column).cast("bigint").alias("v"))
    head = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = int(head["n"])
    if n == 0:
        return vals, 0, None, None
    return vals, n, int(head["lo"]), int(head["hi"])


def _select(vals: DataFrame, n: int, lo: int, hi: int, rank: int) -> RankedValue:
    if lo == hi:
        return RankedValue(lo, 0, n, n)
    ulo, uhi = lo + _SIGN, hi + _SIGN
    top = (ulo ^ uhi).bit_length()
    prefix = (ulo >> top) << top if top < 64 else 0
    u = _unsigned(F.col("v"))
    below, remaining, equal = 0, rank, n
    while top > 0:
        shift = max(top - _CHUNK, 0)
        mask = (1 << (top - shift)) - 1
        cand = vals if top >= 64 else vals.where(F.shiftrightunsigned(u, top) == F.lit(prefix >> top))
        bucket = F.shiftrightunsigned(u, shift).bitwiseAND(F.lit(mask))
        counts = sorted(
            (int(r["b"]), int(r["c"]))
            for r in cand.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
        )
        for b, c in counts:
            if remaining <= c:
                prefix |= b << shift
                equal = c
                break
            remaining -= c
            below += c
        top = shift
    return RankedValue(prefix - _SIGN, below, equal, n)


def value_at_rank(df: DataFrame, column: str, rank: int, descending: bool = False) -> RankedValue | None:
    """The ``rank``-th smallest (or, with ``descending``, largest) non-null value of ``column``, exactly.

    ``rank`` is 1-based. Returns ``None`` when the column has fewer than
    ``rank`` non-null values or ``rank < 1``. ``below`` and ``equal`` always
    count in ascending order. Callers that scan a computed frame several
    times should materialize it first; every pass reads ``df`` once.
    """
    vals, n, lo, hi = _head(df, column)
    if rank < 1 or rank > n:
        return None
    return _select(vals, n, lo, hi, n - rank + 1 if descending else rank)


def value_at_quantile(df: DataFrame, column: str, q: float) -> RankedValue | None:
    """The smallest non-null value with at least ``q`` of all non-null values at or below it."""
    vals, n, lo, hi = _head(df, column)
    if n == 0:
        return None
    return _select(vals, n, lo, hi, min(n, max(1, math.ceil(q * n))))
