"""Everyone a user reaches through chains of any length, by breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.operators.lookup import DEFAULT_BROADCAST_ROWS
from degreegrid.runtime import reliable_checkpoint

# Steps after which the tables of reached users are merged into one.
MERGE_EVERY = 10


def circles(edges: DataFrame, user: int) -> DataFrame:
    """``(id, hops, vouchers)`` of every other user that a chain of edges from ``user`` reaches.

    ``hops`` is the length of the shortest chain, ``vouchers`` the number of users one step
    nearer who have an edge to ``id``. Repeated edges, self-loops and null ends don't matter.

    Only the users found by the last step are expanded in the next one, and users once
    reached are never looked at again. They are broadcast while they are few enough, so that
    a user with very many edges is read where these lie.
    """
    edges = reliable_checkpoint(edges.where("src <> dst").select("src", "dst").distinct())
    start = edges.sparkSession.range(1).select(F.lit(user).cast("long").alias("id"), F.lit(0).alias("hops"), F.lit(0).cast("long").alias("vouchers"))
    reached = latest = reliable_checkpoint(start)
    hops, size = 0, 1
    while size:
        hops += 1
        known, last = reached.select("id"), latest.select(F.col("id").alias("src"))
        if size <= DEFAULT_BROADCAST_ROWS:
            last = F.broadcast(last)
        found = edges.join(last, "src").groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("vouchers"))
        found = found.join(known, "id", "left_anti").select("id", F.lit(hops).alias("hops"), "vouchers")
        latest = reliable_checkpoint(found)
        size = latest.count()
        reached = reached.unionAll(latest)
        if hops % MERGE_EVERY == 0:
            reached = reliable_checkpoint(reached.coalesce(edges.rdd.getNumPartitions()))
    return reached.where("hops > 0")
