"""Two-hop paths in the order of time: the second edge was made after the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# DuckDB over follows: per middle account, its paths with known times, and those in the order of time.
TIMED_PATHS_SQL = """
SELECT e.dst AS id, COUNT(*) AS paths, COUNT(*) FILTER (f.created_at > e.created_at) AS in_order
FROM follows e JOIN follows f ON e.dst = f.src
WHERE e.created_at IS NOT NULL AND f.created_at IS NOT NULL GROUP BY e.dst
"""


def timed_paths(edges: DataFrame) -> DataFrame:
    """``(id, paths, in_order)`` per middle: its two-hop paths, and those whose second edge is the later one.

    ``edges`` has ``src``, ``dst`` and ``created_at``, repeats kept; edges without a time form
    no path here. No path is listed. The edges at a middle are counted by time, and every
    out-edge adds the number of in-edges before it. That running number is taken over days
    first and then within each day, so that a hub's edges are put in order by many tasks.
    """
    timed = edges.where("created_at is not null")
    zero, one = F.lit(0), F.lit(1)
    into = timed.where("dst is not null").select(F.col("dst").alias("id"), "created_at", one.alias("i"), zero.alias("o"))
    moments = into.unionAll(timed.where("src is not null").select("src", "created_at", zero, one))
    moments = moments.groupBy("id", "created_at").agg(F.sum("i").alias("i"), F.sum("o").alias("o"))
    moments = moments.withColumn("day", F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)))

    earlier = Window.partitionBy("id", "day").orderBy("created_at").rowsBetween(Window.unboundedPreceding, -1)
    inside = moments.withColumn("before", F.coalesce(F.sum("i").over(earlier), zero))
    days = inside.groupBy("id", "day").agg(
        F.sum("i").alias("i"), F.sum("o").alias("o"), F.sum(F.col("o") * F.col("before")).alias("in_order")
    )
    earlier = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum("i").over(earlier), zero))
    found = days.groupBy("id").agg(
        (F.sum("i") * F.sum("o")).alias("paths"), F.sum(F.col("in_order") + F.col("o") * F.col("before")).alias("in_order")
    )
    return found.where("paths > 0")
