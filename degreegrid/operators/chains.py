"""Chains of any number of hops, counted without listing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.operators.lookup import SizedLookup

COUNT = "decimal(38,0)"


def carried_back(hop: DataFrame, counts: DataFrame) -> DataFrame:
    """``(id, *values)``: chains that start with an edge of ``hop`` and go on as ``counts`` says.

    ``hop`` has ``src`` and ``dst``, repeats kept; ``counts`` has a row per ``id`` with the
    numbers of chains that start there. Edges are collapsed to pairs first. The users that most
    edges of this hop lead to are chosen anew for every hop, and their counts are brought
    to the edges, so that no hub's edges meet in one task.
    """
    values = [c for c in counts.columns if c != "id"]
    pairs = hop.where("src is not null and dst is not null").groupBy("src", "dst").agg(F.count("*").alias("edges"))
    load = pairs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("load"))
    lookup = SizedLookup.build(counts.join(load, "id"), weight="load")
    times = [F.sum((F.col(v) * F.col("edges")).cast(COUNT)).cast(COUNT).alias(v) for v in values]
    return lookup.inner(pairs, "dst").groupBy(F.col("src").alias("id")).agg(*times)


def chain_counts(hops: list[DataFrame]) -> DataFrame:
    """``(id, paths)``: how many paths over all ``hops``, one edge of each in turn, start at every ``id``.

    The hops may be different relations. A null end of the last hop counts, others lead nowhere.
    """
    last = hops[-1].where("src is not null").groupBy(F.col("src").alias("id")).agg(F.count("*").cast(COUNT).alias("paths"))
    for hop in reversed(hops[:-1]):
        last = carried_back(hop, last)
    return last


def distrust_by_distance(ratings: DataFrame, steps: int = 4) -> DataFrame:
    """``(id, steps, trusting, distrusting, distrust_share)`` for chains of one to ``steps`` ratings.

    All ratings of a chain but the last are positive; the last one's sign is counted.
    """
    up = F.col("rating") > 0
    ends = ratings.groupBy(F.col("src").alias("id")).agg(
        F.count_if(up).cast(COUNT).alias("trusting"), F.count_if(~up).cast(COUNT).alias("distrusting")
    )
    trusted = ratings.where(up).select("src", "dst")
    result = ends.withColumn("steps", F.lit(1))
    for step in range(2, steps + 1):
        ends = carried_back(trusted, ends)
        result = result.unionByName(ends.withColumn("steps", F.lit(step)))
    share = F.col("distrusting").cast("double") / (F.col("trusting") + F.col("distrusting")).cast("double")
    return result.select("id", "steps", "trusting", "distrusting", share.alias("distrust_share"))
