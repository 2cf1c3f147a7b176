"""Combine one-row aggregates into one row without joining them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into a single row.

    The frames are unioned by name (missing columns are null) and collapsed by
    a global ``max``, so every part runs in the same job and no join, not even
    of single rows, is needed.
    """
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols.extend(f.columns)
    return merged.agg(*[F.max(c).alias(c) for c in cols])
