"""Triangles and clustering of an undirected view of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.operators.lookup import SizedLookup
from degreegrid.runtime import reliable_checkpoint

BROADCAST_BYTES = 64 * 2**20

# DuckDB over follows: neighbours, triangles and clustering of every account.
CLUSTERING_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM follows WHERE src <> dst),
n AS (SELECT u AS id, v AS other FROM e UNION ALL SELECT v, u FROM e),
t AS (SELECT a.id, COUNT(*) AS triangles FROM n a JOIN n b ON a.id = b.id AND a.other < b.other
      JOIN e ON e.u = a.other AND e.v = b.other GROUP BY a.id)
SELECT id, COUNT(*) AS neighbors, COALESCE(ANY_VALUE(triangles), 0) AS triangles,
       CASE WHEN COUNT(*) > 1 THEN COALESCE(ANY_VALUE(triangles), 0) * 2.0 / (COUNT(*) * (COUNT(*) - 1)) END AS clustering
FROM n LEFT JOIN t USING (id) GROUP BY id
"""


def clustering(edges: DataFrame) -> DataFrame:
    """``(id, neighbors, triangles, clustering)`` for every account with a neighbour.

    Direction, repeats, self-loops and null ends of the edges don't matter. Every link is
    directed towards the account with more neighbours, ties by id, so that no account keeps
    more than about the root of twice the number of links, and a celebrity keeps hardly any.
    A triangle is found at its first account: the later part of that account's list meets
    the list of each account in it. No pairs of a celebrity's neighbours are listed.
    """
    pairs = edges.where("src <> dst").select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
    pairs = reliable_checkpoint(pairs)
    sides = pairs.select(F.col("u").alias("id"), F.col("v").alias("other")).unionAll(pairs.select("v", "u"))
    degrees = reliable_checkpoint(sides.groupBy("id").agg(F.count("*").alias("neighbors")))
    degree = SizedLookup.build(degrees.withColumn("weight", F.col("neighbors")), weight="weight")

    ranked = degree.inner(pairs, "u").withColumnRenamed("neighbors", "nu")
    ranked = degree.inner(ranked, "v").withColumnRenamed("neighbors", "nv")
    ends = [F.struct(F.col(n).alias("n"), F.col(v).alias("id")) for n, v in (("nu", "u"), ("nv", "v"))]
    upward = ranked.select(F.least(*ends).alias("low"), F.greatest(*ends).alias("other")).select("low.id", "other")
    lists = upward.groupBy("id").agg(F.transform(F.array_sort(F.collect_list("other")), lambda x: x["id"]).alias("above"))
    lists = reliable_checkpoint(lists)

    # Each account's list meets the lists of the accounts in it, as far as they come later.
    asked = lists.select("id", F.posexplode("above").alias("at", "middle"), "above").where(F.col("at") < F.size("above") - 1)
    asked = asked.select("id", "middle", F.slice("above", F.col("at") + 2, F.size("above")).alias("later"))
    widest = lists.agg(F.max(F.size("above"))).first()[0] or 0
    answering = lists.join(degrees, "id").select("id", F.col("above").alias("theirs"), "neighbors")
    answering = SizedLookup.build(
        answering, weight="neighbors", max_broadcast_rows=BROADCAST_BYTES // (8 * widest + 64)
    )
    third = F.array_intersect("later", "theirs").alias("third")
    found = answering.inner(asked, "middle").select("id", "middle", third).where(F.size("third") > 0)
    counts = found.select(F.explode(F.array("id", "middle")).alias("id"), F.size("third").cast("long").alias("n")).unionAll(
        found.select(F.explode("third"), F.lit(1).cast("long"))
    )
    nothing = degrees.select("id", F.lit(0).cast("long").alias("n"), "neighbors")
    n = F.col("neighbors")
    return (
        counts.withColumn("neighbors", F.lit(None).cast("long")).unionAll(nothing)
        .groupBy("id").agg(F.max("neighbors").alias("neighbors"), F.sum("n").alias("triangles"))
        .select("id", "neighbors", "triangles", F.when(n > 1, F.col("triangles") * 2 / (n * (n - 1))).alias("clustering"))
    )
