"""Hub policies: which vertices dominate a two-hop join, and the top of the work ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from degreegrid.functions.grid import balanced_grid
from degreegrid.operators.rank_select import value_at_quantile
from degreegrid.runtime import reliable_checkpoint

DEFAULT_THETA = 1_000_000
DEFAULT_CELLS = 100
DEFAULT_SHARE_THRESHOLDS = (10**4, 10**5, 10**6, 10**7, 10**8)

# DuckDB over follows: vertices whose work exceeds 1,000,000.
HUBS_THRESHOLD_SQL = """
WITH ends AS (
    SELECT dst AS id, 1 AS i, 0 AS o FROM follows WHERE dst IS NOT NULL
    UNION ALL SELECT src, 0, 1 FROM follows WHERE src IS NOT NULL
), d AS (SELECT id, CAST(SUM(i) AS BIGINT) AS in_deg, CAST(SUM(o) AS BIGINT) AS out_deg FROM ends GROUP BY id)
SELECT id, in_deg, out_deg, in_deg * out_deg AS work FROM d WHERE in_deg * out_deg > 1000000
"""


def threshold_hubs(profile: DataFrame, theta: int = DEFAULT_THETA) -> DataFrame:
    """Vertices with ``work > theta`` (strict)."""
    return profile.where(F.col("work") > F.lit(theta)).select("id", "in_deg", "out_deg", "work")


def work_quantile(profile: DataFrame, q: float, rel_error: float | None = None) -> int | None:
    """The work value at quantile ``q`` over all vertices, as one scalar.

    Exact: the smallest work ``w`` with at least ``q`` of the vertices at or
    below it, found by radix selection over the materialized profile, so no
    task ever holds more than one 65,536-bucket histogram of work values. With
    ``rel_error`` a mergeable approximate percentile whose rank is within
    ``rel_error * N`` of ``q * N``. Only scalars and bucket counts reach the
    Spark driver.
    """
    if rel_error is None:
        found = value_at_quantile(reliable_checkpoint(profile.select("work")), "work", float(q))
        return None if found is None else found.value
    agg = F.percentile_approx("work", float(q), int(round(1.0 / rel_error)))
    row = profile.agg(agg.cast("bigint").alias("w")).first()
    return None if row is None else row["w"]


def quantile_hubs(profile: DataFrame, q: float = 0.95, rel_error: float | None = None) -> DataFrame:
    """Vertices with ``work >= quantile(work, q)`` and ``work > 0``; ties at the quantile all included.

    Requiring ``work > 0`` keeps a graph whose quantile is 0 from turning every
    vertex into a hub.
    """
    w = work_quantile(profile, q, rel_error)
    cut = F.lit(w if w is not None else 0)
    return profile.where((F.col("work") >= cut) & (F.col("work") > 0)).select("id", "in_deg", "out_deg", "work")


def top_hubs(profile: DataFrame, k: int = 10, cells: int = DEFAULT_CELLS) -> DataFrame:
    """The ``k`` vertices with the largest work (ties by smaller id), ranked, with balanced grids.

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps
    ``k`` rows, so the ranking window only ever sees ``k`` rows.
    """
    top = profile.orderBy(F.col("work").desc(), F.col("id").asc()).limit(k)
    r, s = balanced_grid(F.col("in_deg"), F.col("out_deg"), cells)
    rank = F.row_number().over(Window.orderBy(F.col("work").desc(), F.col("id").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "id", "in_deg", "out_deg", "work", r.alias("r"), s.alias("s")
    )


def hub_path_share(profile: DataFrame, thetas: Sequence[int] = DEFAULT_SHARE_THRESHOLDS) -> DataFrame:
    """Per threshold: hub count, their summed work, total work and the share held by hubs.

    All thresholds are evaluated in one aggregation pass over the profile and
    then unpivoted; no join and no per-threshold job.
    """
    aggs = [F.sum("work").alias("total_work")]
    for i, t in enumerate(thetas):
        hub = F.col("work") > F.lit(int(t))
        aggs.append(F.count(F.when(hub, 1)).alias(f"h{i}"))
        aggs.append(F.sum(F.when(hub, F.col("work")).otherwise(F.lit(0))).alias(f"w{i}"))
    one = profile.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(int(t)).cast("bigint").alias("theta"),
                    F.col(f"h{i}").cast("bigint").alias("hubs"),
                    F.coalesce(F.col(f"w{i}"), F.lit(0)).cast("bigint").alias("hub_work"),
                )
                for i, t in enumerate(thetas)
            ]
        )
    )
    total = F.coalesce(F.col("total_work"), F.lit(0)).cast("bigint")
    return one.select(rows.alias("x"), total.alias("total_work")).select(
        "x.theta",
        "x.hubs",
        "x.hub_work",
        "total_work",
        F.when(F.col("total_work") > 0, F.col("x.hub_work") / F.col("total_work")).alias("share"),
    )
