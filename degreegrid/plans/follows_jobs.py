"""Jobs over the follow graph (table ``follows``: src, dst, created_at, origin).

Hubs are vertices whose two-hop work ``in_deg * out_deg`` exceeds ``theta``;
their grids hold at most ``cells`` join cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from degreegrid.functions.text import normalize_origin
from degreegrid.operators import grid as G
from degreegrid.operators import reach as R
from degreegrid.operators import two_hop as T
from degreegrid.operators.hub_sets import HubSets
from degreegrid.operators.hubs import DEFAULT_CELLS, DEFAULT_THETA, hub_path_share, threshold_hubs, top_hubs
from degreegrid.operators.lookup import SizedLookup
from degreegrid.operators.profile import (
    degree_histogram,
    degree_profile,
    in_degree,
    out_degree,
    topology_summary,
)
from degreegrid.plans.combine import one_row
from degreegrid.runtime import table_path
from degreegrid.sources.follows import follow_edges, read_follows

# DuckDB over follows: the data-quality row of the follow table.
FOLLOWS_VALIDATION_SQL = """
SELECT
  (SELECT COUNT(*) FROM follows) AS rows,
  (SELECT COUNT(*) FROM follows WHERE dst IS NULL) AS null_dst,
  (SELECT COUNT(*) FROM follows WHERE src = dst) AS self_loops,
  (SELECT COUNT(*) FROM follows) - (SELECT COUNT(*) FROM (SELECT DISTINCT src, dst, created_at, origin FROM follows)) AS repeated_rows,
  (SELECT COUNT(*) FROM follows WHERE dst IS NOT NULL)
    - (SELECT COUNT(*) FROM (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL)) AS repeated_pairs,
  (SELECT COUNT(*) FROM follows WHERE created_at IS NULL) AS null_created_at,
  (SELECT COUNT(*) FROM (SELECT src AS id FROM follows WHERE src IS NOT NULL
                         UNION SELECT dst FROM follows WHERE dst IS NOT NULL)) AS vertices
"""

# DuckDB over follows: rows, missing targets and distinct followers per normalized channel.
ORIGIN_MIX_SQL = """
WITH n AS (
  SELECT src, dst,
         CASE WHEN replace(lower(trim(origin)), '-', '_') LIKE 'campaign=%' THEN 'campaign'
              ELSE replace(lower(trim(origin)), '-', '_') END AS origin
  FROM follows)
SELECT origin, COUNT(*) AS rows, COUNT(*) FILTER (WHERE dst IS NULL) AS null_dst,
       COUNT(DISTINCT src) AS distinct_followers
FROM n GROUP BY origin
"""

# DuckDB over follows: per source, the two-hop paths starting there.
TWO_HOP_COUNT_BY_SOURCE_SQL = """
SELECT e1.src AS a, COUNT(*) AS path_count
FROM follows e1 JOIN follows e2 ON e1.dst = e2.src GROUP BY e1.src
"""

# DuckDB over follows: mutual-follow cycles a -> b -> a per vertex.
TWO_HOP_CYCLES_SQL = """
SELECT e1.src AS a, COUNT(*) AS cycles, COUNT(DISTINCT e1.dst) AS partners
FROM follows e1 JOIN follows e2 ON e1.dst = e2.src AND e2.dst = e1.src
GROUP BY e1.src
"""

# DuckDB over follows: path count, distinct (a, c) pairs and self pairs.
DISTINCT_TWO_HOP_PAIRS_SQL = """
WITH p AS (SELECT e1.src AS a, e2.dst AS c FROM follows e1 JOIN follows e2 ON e1.dst = e2.src)
SELECT (SELECT COUNT(*) FROM p) AS paths,
       (SELECT COUNT(*) FROM (SELECT DISTINCT a, c FROM p WHERE c IS NOT NULL)) AS pairs,
       (SELECT COUNT(*) FROM (SELECT DISTINCT a, c FROM p WHERE c IS NOT NULL AND a = c)) AS self_pairs
"""

# DuckDB over follows: who-to-follow, k = 10 best candidates per follower by distinct middles.
INDIRECT_TOP_K_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL),
cand AS (
  SELECT e1.src AS a, e2.dst AS c, COUNT(*) AS score
  FROM e e1 JOIN e e2 ON e1.dst = e2.src
  WHERE e2.dst <> e1.src
    AND NOT EXISTS (SELECT 1 FROM e d WHERE d.src = e1.src AND d.dst = e2.dst)
  GROUP BY e1.src, e2.dst),
ranked AS (SELECT a, c, score, ROW_NUMBER() OVER (PARTITION BY a ORDER BY score DESC, c) AS rank FROM cand)
SELECT a, c, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
"""


# DuckDB over follows: the edge bag.
FOLLOWS_EDGES_SQL = "SELECT src, dst FROM follows"

# DuckDB over follows: every follow row with all its columns.
FOLLOWS_ROWS_SQL = "SELECT src, dst, created_at, origin FROM follows"

# DuckDB over follows: the degree profile with balanced grid shapes for P = 100 (building block).
_PROFILE_GRID_SQL = """
WITH ends AS (
    SELECT dst AS id, 1 AS i, 0 AS o FROM follows WHERE dst IS NOT NULL
    UNION ALL SELECT src, 0, 1 FROM follows WHERE src IS NOT NULL),
d AS (SELECT id, CAST(SUM(i) AS BIGINT) AS in_deg, CAST(SUM(o) AS BIGINT) AS out_deg FROM ends GROUP BY id),
g0 AS (SELECT id, in_deg, out_deg, in_deg * out_deg AS work,
              GREATEST(1.0, LEAST(100.0, FLOOR(SQRT(in_deg * 100.0 / GREATEST(out_deg, 1))))) AS r0,
              GREATEST(1.0, LEAST(100.0, FLOOR(SQRT(out_deg * 100.0 / GREATEST(in_deg, 1))))) AS s0 FROM d)
SELECT id, in_deg, out_deg, work,
       CAST(CASE WHEN r0 * s0 > 100 THEN GREATEST(1.0, FLOOR(r0 * SQRT(100.0 / (r0 * s0)))) ELSE r0 END AS INTEGER) AS r,
       CAST(CASE WHEN r0 * s0 > 100 THEN GREATEST(1.0, FLOOR(s0 * SQRT(100.0 / (r0 * s0)))) ELSE s0 END AS INTEGER) AS s
FROM g0
"""

# DuckDB over follows: balanced grids of the hubs (work > 1,000,000), P = 100.
HUB_GRID_FLOOR_SQL = f"SELECT * FROM ({_PROFILE_GRID_SQL}) WHERE work > 1000000"

# DuckDB over follows: hubs (work > 1,000,000) with a budget of ceil(work / 1,000,000) cells,
# shaped by the balanced rule under that budget.
HUB_GRID_ADAPTIVE_SQL = """
WITH ends AS (
    SELECT dst AS id, 1 AS i, 0 AS o FROM follows WHERE dst IS NOT NULL
    UNION ALL SELECT src, 0, 1 FROM follows WHERE src IS NOT NULL),
d AS (SELECT id, CAST(SUM(i) AS BIGINT) AS in_deg, CAST(SUM(o) AS BIGINT) AS out_deg FROM ends GROUP BY id),
h AS (SELECT id, in_deg, out_deg, in_deg * out_deg AS work,
             CAST(CEIL(in_deg * out_deg / 1000000.0) AS INTEGER) AS cells
      FROM d WHERE in_deg * out_deg > 1000000),
g0 AS (SELECT *, GREATEST(1.0, LEAST(cells * 1.0, FLOOR(SQRT(in_deg * cells * 1.0 / GREATEST(out_deg, 1))))) AS r0,
                 GREATEST(1.0, LEAST(cells * 1.0, FLOOR(SQRT(out_deg * cells * 1.0 / GREATEST(in_deg, 1))))) AS s0 FROM h),
g AS (SELECT id, in_deg, out_deg, work, cells,
             CAST(CASE WHEN r0 * s0 > cells THEN GREATEST(1.0, FLOOR(r0 * SQRT(cells / (r0 * s0)))) ELSE r0 END AS INTEGER) AS r,
             CAST(CASE WHEN r0 * s0 > cells THEN GREATEST(1.0, FLOOR(s0 * SQRT(cells / (r0 * s0)))) ELSE s0 END AS INTEGER) AS s
      FROM g0)
SELECT *, CAST(CEIL(work / (r * s * 1.0)) AS BIGINT) AS mean_cell_work FROM g
"""

# DuckDB over follows: the ten vertices with the most work, ranked, with their grids.
TOP_HUBS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY work DESC, id) AS INTEGER) AS rank, id, in_deg, out_deg, work, r, s
FROM ({_PROFILE_GRID_SQL}) ORDER BY work DESC, id LIMIT 10
"""

# DuckDB over follows: rows shipped per hub without splitting, with 1-D salting and on the grid.
GRID_COST_SQL = f"""
SELECT id, r, s, in_deg + out_deg AS cost_none, in_deg + 100 * out_deg AS cost_1d,
       in_deg * s + out_deg * r AS cost_2d,
       CAST(in_deg + 100 * out_deg AS DOUBLE) / (in_deg * s + out_deg * r) AS ratio_1d_2d
FROM ({HUB_GRID_FLOOR_SQL})
"""

# DuckDB over follows: extra rows the grid ships for all hubs.
REPLICATION_OVERHEAD_SQL = f"""
WITH g AS ({_PROFILE_GRID_SQL})
SELECT COUNT(*) FILTER (WHERE work > 1000000) AS hubs,
       CAST(COALESCE(SUM(CASE WHEN work > 1000000 THEN in_deg * (s - 1) + out_deg * (r - 1) ELSE 0 END), 0) AS BIGINT) AS extra_rows,
       CAST(COALESCE(SUM(out_deg), 0) AS BIGINT) AS edges,
       CASE WHEN SUM(out_deg) > 0 THEN SUM(CASE WHEN work > 1000000 THEN in_deg * (s - 1) + out_deg * (r - 1) ELSE 0 END) / SUM(out_deg) END AS overhead,
       CAST(COALESCE(SUM(CASE WHEN work > 1000000 THEN work ELSE 0 END), 0) AS BIGINT) AS hub_work,
       CAST(COALESCE(SUM(work), 0) AS BIGINT) AS total_work
FROM g
"""

# DuckDB over follows: hub count and share of work per threshold.
HUB_PATH_SHARE_SQL = f"""
WITH g AS ({_PROFILE_GRID_SQL}), t AS (SELECT unnest([10000, 100000, 1000000, 10000000, 100000000]) AS theta)
SELECT CAST(theta AS BIGINT) AS theta, COUNT(g.id) FILTER (WHERE g.work > theta) AS hubs,
       CAST(COALESCE(SUM(CASE WHEN g.work > theta THEN g.work ELSE 0 END), 0) AS BIGINT) AS hub_work,
       CAST((SELECT COALESCE(SUM(work), 0) FROM g) AS BIGINT) AS total_work,
       CASE WHEN (SELECT SUM(work) FROM g) > 0
            THEN COALESCE(SUM(CASE WHEN g.work > theta THEN g.work ELSE 0 END), 0) / (SELECT SUM(work) FROM g) END AS share
FROM t LEFT JOIN g ON true GROUP BY theta
"""

# DuckDB over follows: balanced, rounded and 1-D grids per hub.
GRID_POLICY_COMPARE_SQL = f"""
SELECT id, r AS r_bal, s AS s_bal,
       CAST(GREATEST(1, ROUND(SQRT(in_deg * 100.0 / (out_deg + 1)))) AS INTEGER) AS r_round,
       CAST(GREATEST(1, ROUND(SQRT(out_deg * 100.0 / (in_deg + 1)))) AS INTEGER) AS s_round,
       100 AS r_1d, 1 AS s_1d, r * s AS cells_bal,
       CAST(GREATEST(1, ROUND(SQRT(in_deg * 100.0 / (out_deg + 1)))) * GREATEST(1, ROUND(SQRT(out_deg * 100.0 / (in_deg + 1)))) AS INTEGER) AS cells_round,
       GREATEST(1, ROUND(SQRT(in_deg * 100.0 / (out_deg + 1)))) * GREATEST(1, ROUND(SQRT(out_deg * 100.0 / (in_deg + 1)))) > 100 AS over_cap
FROM ({HUB_GRID_FLOOR_SQL})
"""

# DuckDB over follows: paths with a flag telling whether the middle is a hub.
TWO_HOP_PATHS_BRANCH_SQL = f"""
WITH h AS (SELECT id FROM ({HUB_GRID_FLOOR_SQL}))
SELECT e1.src AS a, e1.dst AS b, e2.dst AS c, e1.dst IN (SELECT id FROM h) AS is_hub
FROM follows e1 JOIN follows e2 ON e1.dst = e2.src
"""

# DuckDB over follows: paths through hub middles.
PATHS_HUB_SQL = f"SELECT a, b, c FROM ({TWO_HOP_PATHS_BRANCH_SQL}) WHERE is_hub"

# DuckDB over follows: paths through non-hub middles.
PATHS_NONHUB_SQL = f"SELECT a, b, c FROM ({TWO_HOP_PATHS_BRANCH_SQL}) WHERE NOT is_hub"

# DuckDB over follows: the branch count with its hub and non-hub parts.
TWO_HOP_COUNT_BRANCH_SQL = f"""
SELECT COUNT(*) AS path_count, COUNT(*) FILTER (WHERE is_hub) AS hub_paths, COUNT(*) FILTER (WHERE NOT is_hub) AS nonhub_paths
FROM ({TWO_HOP_PATHS_BRANCH_SQL})
"""

# DuckDB over follows: new followers per UTC day of each hub.
FOLLOWS_DAILY_HUB_INTAKE_SQL = f"""
SELECT f.dst AS hub, CAST(f.created_at AS DATE) AS day, COUNT(*) AS follows
FROM follows f JOIN ({HUB_GRID_FLOOR_SQL}) h ON f.dst = h.id
WHERE f.created_at IS NOT NULL GROUP BY 1, 2
"""


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_edges(read_follows(spark, table_path(tables_dir, "follows")))


def _hub_lookup(profile: DataFrame, theta: int, cells: int, policy: str = "balanced") -> SizedLookup:
    return G.grid_lookup(G.hub_grid(threshold_hubs(profile, theta), cells, policy))


def follows_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow table as a bag of BIGINT edges ``(src, dst)``, every row kept."""
    return _edges(spark, tables_dir)


def follows_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data-quality row: rows, null targets, self-loops, repeated rows and pairs, null times, vertices."""
    f = read_follows(spark, table_path(tables_dir, "follows"))
    basic = f.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("dst").isNull(), 1)).alias("null_dst"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
        F.count(F.when(F.col("created_at").isNull(), 1)).alias("null_created_at"),
    )
    rows = f.groupBy("src", "dst", "created_at", "origin").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum(F.col("n") - 1).alias("repeated_rows")
    )
    pairs = (
        f.where(F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(F.col("n") - 1).alias("repeated_pairs"))
    )
    vertices = degree_profile(follow_edges(f)).agg(F.count(F.lit(1)).alias("vertices"))
    out = one_row(basic, rows, pairs, vertices)
    cols = ["rows", "null_dst", "self_loops", "repeated_rows", "repeated_pairs", "null_created_at", "vertices"]
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def origin_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, missing targets and distinct followers per normalized origin channel (null is a group)."""
    f = read_follows(spark, table_path(tables_dir, "follows"))
    return (
        f.select("src", "dst", normalize_origin(F.col("origin")).alias("origin"))
        .groupBy("origin")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count(F.when(F.col("dst").isNull(), 1)).cast("bigint").alias("null_dst"),
            F.countDistinct("src").cast("bigint").alias("distinct_followers"),
        )
    )


def out_degree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree per source vertex."""
    return out_degree(_edges(spark, tables_dir))


def in_degree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree per non-null target vertex."""
    return in_degree(_edges(spark, tables_dir))


def degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree profile ``(id, in_deg, out_deg, work)`` of the follow graph."""
    return degree_profile(_edges(spark, tables_dir)).select("id", "in_deg", "out_deg", "work")


def topology_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row topology summary with exact 99th percentiles."""
    return topology_summary(degree_profile(_edges(spark, tables_dir)), exact=True)


def topology_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row topology summary with approximate (sketch) 99th percentiles."""
    return topology_summary(degree_profile(_edges(spark, tables_dir)), exact=False)


def degree_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per in-degree and per out-degree value."""
    return degree_histogram(degree_profile(_edges(spark, tables_dir)))


def hubs_threshold(spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA) -> DataFrame:
    """Vertices whose work exceeds ``theta``."""
    return threshold_hubs(degree_profile(_edges(spark, tables_dir)), theta)


def top_hubs_job(spark: SparkSession, tables_dir: str, k: int = 10, cells: int = DEFAULT_CELLS) -> DataFrame:
    """The ``k`` vertices with the most work, ranked, with balanced grid shapes."""
    return top_hubs(degree_profile(_edges(spark, tables_dir)), k, cells)


def hub_grid_floor(
    spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Balanced, capped grid per hub."""
    return G.hub_grid(threshold_hubs(degree_profile(_edges(spark, tables_dir)), theta), cells, "balanced")


def hub_grid_adaptive(
    spark: SparkSession,
    tables_dir: str,
    theta: int = DEFAULT_THETA,
    target_cell_work: int | None = None,
    max_cells: int | None = None,
) -> DataFrame:
    """Per hub, a grid whose cell budget follows its work: about ``target_cell_work`` paths per cell.

    The target defaults to ``theta``, so after splitting no cell holds more
    paths than the heaviest vertex that is not a hub.
    """
    target = theta if target_cell_work is None else target_cell_work
    return G.adaptive_hub_grid(threshold_hubs(degree_profile(_edges(spark, tables_dir)), theta), target, max_cells)


def two_hop_count_adaptive(
    spark: SparkSession,
    tables_dir: str,
    theta: int = DEFAULT_THETA,
    target_cell_work: int | None = None,
    max_cells: int | None = None,
) -> DataFrame:
    """Path count by the single-pass plan on adaptive hub grids; equal to the plain count."""
    e = _edges(spark, tables_dir)
    target = theta if target_cell_work is None else target_cell_work
    grid = G.adaptive_hub_grid(threshold_hubs(degree_profile(e), theta), target, max_cells)
    first, second = T.bundled(e)
    return T.count_paths(T.unified_paths(first, G.grid_lookup(grid), second))


def grid_cost(spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Per hub: rows shipped unsplit, 1-D salted and on the balanced grid."""
    grid = G.hub_grid(threshold_hubs(degree_profile(_edges(spark, tables_dir)), theta), cells, "balanced")
    return G.grid_cost(grid, cells)


def replication_overhead(
    spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Extra rows the grid plan ships for all hubs and their share of the edges."""
    return G.replication_overhead(degree_profile(_edges(spark, tables_dir)), theta, cells)


def hub_path_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all two-hop work held by hubs, per threshold."""
    return hub_path_share(degree_profile(_edges(spark, tables_dir)))


def grid_policy_compare(
    spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Balanced, rounded and 1-D grids per hub side by side."""
    return G.grid_policy_compare(threshold_hubs(degree_profile(_edges(spark, tables_dir)), theta), cells)


def salted_in(spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Hub in-edges with a grid row each, copied to every grid column."""
    e = _edges(spark, tables_dir)
    return G.salt_in(e, _hub_lookup(degree_profile(e), theta, cells))


def salted_out(spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Hub out-edges with a grid column each, copied to every grid row."""
    e = _edges(spark, tables_dir)
    return G.salt_out(e, _hub_lookup(degree_profile(e), theta, cells))


def cell_work_total(
    spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Per hub: cells used, total work and the largest cell's work."""
    e = _edges(spark, tables_dir)
    return G.cell_work(e, _hub_lookup(degree_profile(e), theta, cells))


def two_hop_count_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path count by one plain self-join."""
    return T.count_paths(T.plain_paths(*T.bundled(_edges(spark, tables_dir))))


def two_hop_count_unified(
    spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Path count by the single-pass grid plan."""
    e = _edges(spark, tables_dir)
    first, second = T.bundled(e)
    return T.count_paths(T.unified_paths(first, _hub_lookup(degree_profile(e), theta, cells), second))


def two_hop_count_branch(
    spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Path count, hub paths and non-hub paths by the branch plan."""
    e = _edges(spark, tables_dir)
    first, second = T.bundled(e)
    return T.branch_count(first, _hub_lookup(degree_profile(e), theta, cells), second)


def two_hop_count_salt1d(
    spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Path count and shipped rows with 1-D salting of hubs."""
    e = _edges(spark, tables_dir)
    first, second = T.bundled(e)
    return T.salt1d_count(first, _hub_lookup(degree_profile(e), theta, cells, "salt1d"), second)


def two_hop_count_algebraic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path count as the sum of in-degree times out-degree, without listing paths."""
    return T.algebraic_count(degree_profile(_edges(spark, tables_dir)))


def two_hop_paths_unified(
    spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Every path ``(a, b, c)`` by the single-pass grid plan."""
    e = _edges(spark, tables_dir)
    return T.unified_paths(e, _hub_lookup(degree_profile(e), theta, cells))


def two_hop_paths_branch(
    spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Every path ``(a, b, c, is_hub)`` by the branch plan."""
    e = _edges(spark, tables_dir)
    return T.branch_paths(e, _hub_lookup(degree_profile(e), theta, cells))


def paths_hub(spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Paths through hub middles, on the hub grids."""
    e = _edges(spark, tables_dir)
    lookup = _hub_lookup(degree_profile(e), theta, cells)
    if lookup.rows == 0:
        return T.plain_paths(e).where(F.lit(False))
    return T.hub_paths(e, lookup)


def paths_nonhub(spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Paths through non-hub middles, by a plain join of the remainders."""
    e = _edges(spark, tables_dir)
    return T.nonhub_paths(e, _hub_lookup(degree_profile(e), theta, cells))


def two_hop_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per follower, the number of two-hop paths starting at it."""
    e = _edges(spark, tables_dir)
    profile = degree_profile(e).where(F.col("out_deg") > 0)
    lookup = SizedLookup.build(profile.select("id", "out_deg", "in_deg"), key="id", weight="in_deg")
    return R.paths_by_source(e, lookup)


def indirect_top_k(
    spark: SparkSession, tables_dir: str, k: int = 10, theta: int = DEFAULT_THETA
) -> DataFrame:
    """Who-to-follow: per follower the ``k`` best accounts it reaches in two hops but does not follow."""
    e = _edges(spark, tables_dir)
    distinct_edges = R.direct_pairs(e).select(F.col("a").alias("src"), F.col("c").alias("dst"))
    return R.suggestions(e, G.adaptive_lookup(degree_profile(distinct_edges), theta), k)


def two_hop_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex, two-hop paths back to itself and distinct partners."""
    return R.two_hop_cycles(_edges(spark, tables_dir))


def distinct_two_hop_pairs(
    spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Exact path count, distinct ``(a, c)`` pairs and self pairs."""
    e = _edges(spark, tables_dir)
    sets = HubSets.build(e, e)
    return R.distinct_pairs_summary(R.weighted_pair_paths(e, G.adaptive_lookup(degree_profile(e), theta), sets=sets), sets)


def distinct_two_hop_pairs_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact path count and a HyperLogLog estimate of distinct ``(a, c)`` pairs, without listing paths."""
    e = _edges(spark, tables_dir)
    return R.distinct_pairs_estimate(e, degree_profile(e))


def follows_daily_hub_intake(spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA) -> DataFrame:
    """New followers per UTC day of each hub account, late rows counted on their own day."""
    f = read_follows(spark, table_path(tables_dir, "follows"))
    hubs = threshold_hubs(degree_profile(follow_edges(f)), theta).select("id", "in_deg")
    lookup = SizedLookup.build(hubs, key="id", weight="in_deg")
    rows = f.where(F.col("created_at").isNotNull()).select("dst", "created_at")
    return daily_intake(lookup.inner(rows, "dst"))


def utc_day(ts: F.Column, session_tz: str) -> F.Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, session_tz))


def daily_intake(hub_rows: DataFrame) -> DataFrame:
    """``(hub, day, follows)`` from follow rows already restricted to hub targets."""
    tz = hub_rows.sparkSession.conf.get("spark.sql.session.timeZone")
    return hub_rows.groupBy(F.col("dst").alias("hub"), utc_day(F.col("created_at"), tz).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("follows")
    )


def two_hop_plan_compare(
    spark: SparkSession, tables_dir: str, theta: int = DEFAULT_THETA, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Path count of every plan on the follow graph, side by side; all rows must agree."""
    e = _edges(spark, tables_dir)
    profile = degree_profile(e)
    hubs = threshold_hubs(profile, theta)
    adaptive = G.grid_lookup(G.adaptive_hub_grid(hubs, theta))
    return T.plan_counts(
        e, G.adaptive_lookup(profile, theta), _hub_lookup(profile, theta, cells, "salt1d"), lookup_adaptive=adaptive
    )
