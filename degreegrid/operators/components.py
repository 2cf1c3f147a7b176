"""Connected components of an undirected edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.runtime import reliable_checkpoint


def _stars(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Tie every vertex's neighbours (all larger ones, or the smaller ones and itself) to its smallest neighbour."""
    if larger_only:
        near = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        tied = near.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        tied = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tied = tied.unionAll(least.select("u", F.col("m").alias("v")))
    return tied.where("u <> v").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every endpoint; the component is its smallest node id.

    Alternates large-star and small-star steps, which shrink every component to a
    star around its smallest vertex in a number of steps logarithmic in its size.
    Edges never leave the executors; only their count and checksum do. Null ends
    and self-loops link nothing; a node that only has self-loops is not returned.
    """
    pairs = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    )
    pairs = reliable_checkpoint(pairs.distinct())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
        pairs = reliable_checkpoint(_stars(_stars(pairs, True), False))
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )
