"""Degree profile and topology summaries of a directed edge bag.

The profile is built with a single shuffle: every edge contributes ``(dst, in=1)``
and ``(src, out=1)`` to one union, which one ``groupBy(id)`` sums. Partial
aggregation collapses a celebrity key to one row per map task before the
shuffle, so a vertex holding a third of all edges costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# DuckDB over the raw follow table: the degree profile the operator must return.
DEGREES_SQL = """
WITH ends AS (
    SELECT dst AS id, 1 AS i, 0 AS o FROM follows WHERE dst IS NOT NULL
    UNION ALL
    SELECT src AS id, 0 AS i, 1 AS o FROM follows WHERE src IS NOT NULL
)
SELECT id, CAST(SUM(i) AS BIGINT) AS in_deg, CAST(SUM(o) AS BIGINT) AS out_deg,
       CAST(SUM(i) * SUM(o) AS BIGINT) AS work
FROM ends GROUP BY id
"""

OUT_DEGREE_SQL = "SELECT src AS id, COUNT(*) AS out_deg FROM follows WHERE src IS NOT NULL GROUP BY src"

IN_DEGREE_SQL = "SELECT dst AS id, COUNT(*) AS in_deg FROM follows WHERE dst IS NOT NULL GROUP BY dst"

TOPOLOGY_SQL = f"""
WITH d AS ({DEGREES_SQL})
SELECT COUNT(*) AS n_vertices, MAX(in_deg) AS max_in, MAX(out_deg) AS max_out, MAX(work) AS max_work,
       AVG(in_deg) AS avg_in, AVG(out_deg) AS avg_out,
       CAST(quantile_disc(in_deg, 0.99) AS BIGINT) AS p99_in,
       CAST(quantile_disc(out_deg, 0.99) AS BIGINT) AS p99_out
FROM d
"""

DEGREE_HISTOGRAM_SQL = f"""
WITH d AS ({DEGREES_SQL})
SELECT 'in' AS direction, in_deg AS degree, COUNT(*) AS vertices FROM d GROUP BY in_deg
UNION ALL
SELECT 'out' AS direction, out_deg AS degree, COUNT(*) AS vertices FROM d GROUP BY out_deg
"""


def out_degree(edges: DataFrame) -> DataFrame:
    """``(id, out_deg)`` per distinct source; rows with a null target still count."""
    return edges.where(F.col("src").isNotNull()).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_deg"))


def in_degree(edges: DataFrame) -> DataFrame:
    """``(id, in_deg)`` per distinct non-null target."""
    return edges.where(F.col("dst").isNotNull()).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_deg"))


def degree_profile(e_in: DataFrame, e_out: DataFrame | None = None) -> DataFrame:
    """``(id, in_deg, out_deg, work)`` for every non-null vertex.

    ``in_deg`` counts rows of ``e_in`` whose ``dst`` is the vertex, ``out_deg``
    rows of ``e_out`` (default ``e_in``) whose ``src`` is it; both are 0 on a
    side where the vertex never appears. ``work = in_deg * out_deg`` is the
    number of two-hop paths through the vertex when it is the middle, so the
    sum of ``work`` equals the two-hop path count. A null id is not a vertex.
    """
    e_out = e_in if e_out is None else e_out
    ins = e_in.where(F.col("dst").isNotNull()).select(
        F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")
    )
    outs = e_out.where(F.col("src").isNotNull()).select(
        F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")
    )
    return (
        ins.unionByName(outs)
        .groupBy("id")
        .agg(F.sum("i").cast("bigint").alias("in_deg"), F.sum("o").cast("bigint").alias("out_deg"))
        .withColumn("work", F.col("in_deg") * F.col("out_deg"))
    )


def topology_summary(profile: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row: vertex count, maxima, mean degrees and 99th percentiles of in/out-degree.

    With ``exact`` the percentile is the smallest degree ``d`` such that at least
    99% of vertices have degree at most ``d`` (``percentile_disc``, whose buffer
    holds one entry per distinct degree value). That buffer is bounded by the
    graph: ``k`` distinct degrees need at least ``k(k+1)/2`` edges, so there are
    at most ``sqrt(2E)`` of them (about 1.4 M at 10^12 edges), unlike the work
    values, whose quantile is found by radix selection. Otherwise ``percentile_approx``
    with the given accuracy, a mergeable sketch. On an empty profile the count
    is 0 and every other column is null.
    """
    if exact:
        p99_in = F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY in_deg)")
        p99_out = F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY out_deg)")
    else:
        p99_in = F.percentile_approx("in_deg", 0.99, accuracy)
        p99_out = F.percentile_approx("out_deg", 0.99, accuracy)
    return profile.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.max("in_deg").alias("max_in"),
        F.max("out_deg").alias("max_out"),
        F.max("work").alias("max_work"),
        F.avg("in_deg").alias("avg_in"),
        F.avg("out_deg").alias("avg_out"),
        p99_in.cast("bigint").alias("p99_in"),
        p99_out.cast("bigint").alias("p99_out"),
    )


def degree_histogram(profile: DataFrame) -> DataFrame:
    """``(direction, degree, vertices)``: how many vertices have each in- and out-degree, 0 included."""
    sides = F.explode(
        F.array(
            F.struct(F.lit("in").alias("direction"), F.col("in_deg").alias("degree")),
            F.struct(F.lit("out").alias("direction"), F.col("out_deg").alias("degree")),
        )
    )
    return (
        profile.select(sides.alias("d"))
        .groupBy(F.col("d.direction").alias("direction"), F.col("d.degree").alias("degree"))
        .agg(F.count(F.lit(1)).alias("vertices"))
    )
