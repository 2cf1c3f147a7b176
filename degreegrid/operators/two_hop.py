"""Exact two-hop path evaluation ``(a)->(b)->(c)`` under four physical plans.

A path is an ordered pair of edge rows ``(e1, e2)`` with ``e1.dst = e2.src``
non-null; edges form a bag, so repeated rows multiply paths, self-loops and
``a = c`` are kept and ``c`` may be null. Every plan returns the same bag.

* ``plain``   - one equi-join on the middle vertex; a hub's work lands in one task.
* ``unified`` - one join on ``(b, row, col)``: hubs use their grid, every other
  vertex a one-cell grid. One pass, one shuffle per side.
* ``branch``  - hubs joined on their grids, the rest joined plainly, then unioned;
  the branches are disjoint on the middle vertex, so no path is counted twice.
* ``salt1d``  - the grid plan with a ``P x 1`` grid for every hub: in-edges
  salted into ``P`` rows, out-edges copied ``P`` times.

``e1`` and ``e2`` may be different relations (typed hops); by default both are
the same edge bag.

Paths that are only counted need not be listed one by one: ``bundled`` puts the edges
of a middle vertex into a bounded number of bundles, any plan joins these, and the
counts add up what the joined bundles hold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.functions.grid import all_coordinates, cell_coordinate
from degreegrid.functions.known_ends import KNOWN_ENDS, in_column
from degreegrid.operators.lookup import SizedLookup
from degreegrid.runtime import reliable_checkpoint

STRATEGIES = ("plain", "unified", "branch", "salt1d")

# A cell join has a partition for every so many hub cells, within this many times the session's partitions,
# so that many small hubs do not make more tasks than Spark can schedule.
CELLS_PER_PARTITION = 8
MOST_PARTITIONS = 10

# Bundles for the edges into a vertex, and for those out of it; a count joins at most their product per vertex.
BUNDLES = 8

# DuckDB over follows: the plain self-join count every plan must equal.
TWO_HOP_COUNT_SQL = """
SELECT COUNT(*) AS path_count FROM follows e1 JOIN follows e2 ON e1.dst = e2.src
"""

# DuckDB over follows: every two-hop path as a bag.
TWO_HOP_PATHS_SQL = """
SELECT e1.src AS a, e1.dst AS b, e2.dst AS c FROM follows e1 JOIN follows e2 ON e1.dst = e2.src
"""


def _extra(df: DataFrame) -> list[str]:
    """Columns besides ``src`` and ``dst``; they ride along with their edge into the path."""
    return [c for c in df.columns if c not in ("src", "dst")]


def _first_hop(e1: DataFrame, keep_null: bool = False) -> DataFrame:
    side = e1.select(F.col("src").alias("a"), F.col("dst").alias("b"), *_extra(e1))
    return side if keep_null else side.where(F.col("b").isNotNull())


def _second_hop(e2: DataFrame) -> DataFrame:
    return e2.select(F.col("src").alias("b"), F.col("dst").alias("c"), *_extra(e2)).where(F.col("b").isNotNull())


def _carried(left: DataFrame, right: DataFrame) -> list[str]:
    skip = {"a", "b", "c", "r", "s", "row", "col"}
    return [c for c in left.columns + right.columns if c not in skip]


def cell_partitions(lookup: SizedLookup, partitions: int | None = None) -> int:
    """Partitions of a cell join: ``partitions`` if given, else the session's number or more for many cells."""
    if partitions:
        return partitions
    session = int(lookup.hot.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = lookup.total(F.col("r").cast("bigint") * F.col("s"))
    return min(max(session, -(-cells // CELLS_PER_PARTITION)), MOST_PARTITIONS * session)


def _grid_in(first: DataFrame) -> DataFrame:
    """In-side of a cell join: one row by ``a``, copied to every column."""
    r = F.coalesce(F.col("r"), F.lit(1))
    s = F.coalesce(F.col("s"), F.lit(1))
    keep = [c for c in first.columns if c not in ("r", "s")]
    copies = first.select(
        *keep, cell_coordinate(F.col("a"), r).alias("row"), F.explode(all_coordinates(s)).alias("col"), s.alias("s")
    )
    if KNOWN_ENDS in keep:
        copies = copies.withColumn(KNOWN_ENDS, in_column(F.col("col"), F.col("s")))
    return copies.drop("s")


def _grid_out(second: DataFrame) -> DataFrame:
    """Out-side of a cell join: one column by ``c``, copied to every row."""
    r = F.coalesce(F.col("r"), F.lit(1))
    s = F.coalesce(F.col("s"), F.lit(1))
    keep = [c for c in second.columns if c not in ("r", "s")]
    return second.select(
        *keep, F.explode(all_coordinates(r)).alias("row"), cell_coordinate(F.col("c"), s).alias("col")
    )


def _cell_join(left: DataFrame, right: DataFrame, n: int) -> DataFrame:
    """Join on ``(b, row, col)`` with explicit hash partitioning of both sides.

    An explicit repartition by number is never coalesced by adaptive
    execution, so the cells of one hub stay spread over tasks instead of being
    merged back into the partition that the grid was meant to split.
    """
    keys = ["b", "row", "col"]
    joined = left.repartition(n, *keys).join(right.repartition(n, *keys), keys)
    return joined.select("a", "b", "c", *_carried(left, right))


def plain_paths(e1: DataFrame, e2: DataFrame | None = None) -> DataFrame:
    """``(a, b, c)`` by one equi-join on the middle vertex."""
    e2 = e1 if e2 is None else e2
    left, right = _first_hop(e1), _second_hop(e2)
    return left.join(right, "b").select("a", "b", "c", *_carried(left, right))


def unified_paths(
    e1: DataFrame, lookup: SizedLookup | None, e2: DataFrame | None = None, partitions: int | None = None
) -> DataFrame:
    """``(a, b, c)`` in one join: hubs on their grids, all other middles on a 1 x 1 grid."""
    e2 = e1 if e2 is None else e2
    if lookup is None or lookup.rows == 0:
        return plain_paths(e1, e2)
    left = _grid_in(lookup.left(_first_hop(e1), "b"))
    right = _grid_out(lookup.left(_second_hop(e2), "b"))
    return _cell_join(left, right, cell_partitions(lookup, partitions))


def hub_paths(
    e1: DataFrame, lookup: SizedLookup, e2: DataFrame | None = None, partitions: int | None = None
) -> DataFrame:
    """Paths whose middle vertex is in the lookup (a hub), joined on the hub grids."""
    e2 = e1 if e2 is None else e2
    left = _grid_in(lookup.inner(_first_hop(e1), "b"))
    right = _grid_out(lookup.inner(_second_hop(e2), "b"))
    return _cell_join(left, right, cell_partitions(lookup, partitions))


def nonhub_paths(e1: DataFrame, lookup: SizedLookup, e2: DataFrame | None = None) -> DataFrame:
    """Paths whose middle vertex is not a hub: plain join of both anti-joined remainders."""
    e2 = e1 if e2 is None else e2
    left = lookup.anti(_first_hop(e1), "b")
    right = lookup.anti(_second_hop(e2), "b")
    return left.join(right, "b").select("a", "b", "c", *_carried(left, right))


def branch_paths(
    e1: DataFrame, lookup: SizedLookup | None, e2: DataFrame | None = None, partitions: int | None = None
) -> DataFrame:
    """``(a, b, c, is_hub)``: hub-grid paths unioned with non-hub paths."""
    e2 = e1 if e2 is None else e2
    if lookup is None or lookup.rows == 0:
        return plain_paths(e1, e2).withColumn("is_hub", F.lit(False))
    hub = hub_paths(e1, lookup, e2, partitions).withColumn("is_hub", F.lit(True))
    rest = nonhub_paths(e1, lookup, e2).withColumn("is_hub", F.lit(False))
    return hub.unionByName(rest)


def two_hop_paths(
    e1: DataFrame,
    lookup: SizedLookup | None = None,
    e2: DataFrame | None = None,
    strategy: str = "unified",
    partitions: int | None = None,
) -> DataFrame:
    """Every two-hop path ``(a, b, c)`` with the chosen plan (see the module docstring).

    For ``salt1d`` pass a lookup built from a ``P x 1`` grid.
    """
    if strategy == "plain":
        return plain_paths(e1, e2)
    if strategy in ("unified", "salt1d"):
        return unified_paths(e1, lookup, e2, partitions)
    if strategy == "branch":
        return branch_paths(e1, lookup, e2, partitions).drop("is_hub")
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")


def bundled(e1: DataFrame, e2: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Both hops with the edges of each middle vertex in at most ``BUNDLES`` bundles, for counting.

    The outer end of an edge becomes the number of its bundle; ``n1`` and ``n2`` are the
    edges in a bundle of the first and second hop. A pair of joined bundles stands for
    ``n1 * n2`` paths, so the joined rows grow with the edges and not with the paths.
    """
    e2 = e1 if e2 is None else e2

    def bundle(end: str) -> F.Column:
        return F.pmod(F.xxhash64(end), F.lit(BUNDLES)).alias(end)

    first = e1.groupBy(bundle("src"), "dst").agg(F.count(F.lit(1)).alias("n1"))
    second = e2.groupBy("src", bundle("dst")).agg(F.count(F.lit(1)).alias("n2"))
    return first, second


def sized_bundles(edges: DataFrame, profile: DataFrame, pairs: int) -> tuple[DataFrame, DataFrame, int]:
    """Both hops in bundles of equal size, to measure a join that has more than ``pairs`` paths; and that size.

    Unlike ``bundled``, a vertex keeps its share of the work: one with a hundred times the
    edges has a hundred times the bundles. So the join is as uneven as that of the edges, but
    joins about ``pairs`` pairs of bundles, and some for the vertices with few edges.
    ``profile`` is the degree profile of ``edges``. With fewer paths the edges stay as they are.
    """
    paths = profile.agg(F.sum("work")).first()[0] or 0
    size = math.ceil(math.sqrt(paths / pairs))
    if size <= 1:
        return edges, edges, 1
    ins, outs = (F.ceil(F.col(degree) / size).alias(name) for degree, name in (("in_deg", "ins"), ("out_deg", "outs")))
    large = profile.where(F.greatest("in_deg", "out_deg") > size)
    large = SizedLookup.build(large.select("id", ins, outs, (F.col("in_deg") + F.col("out_deg")).alias("rows")), weight="rows")

    def bundle(end: str, bundles: str) -> F.Column:
        return F.pmod(F.xxhash64(end), F.greatest(F.coalesce(bundles, F.lit(1)), F.lit(1))).alias(end)

    first = large.left(edges, "dst").groupBy(bundle("src", "ins"), "dst").agg(F.count(F.lit(1)).alias("n1"))
    second = large.left(edges, "src").groupBy("src", bundle("dst", "outs")).agg(F.count(F.lit(1)).alias("n2"))
    return first, second, size


def _number(rows: DataFrame, where: F.Column | None = None) -> F.Column:
    """How many paths or edges the rows stand for, bundles counted in full."""
    held = F.lit(1).cast("bigint")
    for n in ("n1", "n2"):
        held = held * F.col(n) if n in rows.columns else held
    total = F.sum(held if where is None else F.when(where, held))
    return F.coalesce(total, F.lit(0)).cast("bigint")


def count_paths(paths: DataFrame) -> DataFrame:
    """One row ``path_count``; only join keys and bundle sizes survive column pruning below the count."""
    return paths.agg(_number(paths).alias("path_count"))


def branch_count(
    e1: DataFrame, lookup: SizedLookup | None, e2: DataFrame | None = None, partitions: int | None = None
) -> DataFrame:
    """One row ``(path_count, hub_paths, nonhub_paths)`` from both branches in a single job."""
    paths = branch_paths(e1, lookup, e2, partitions)
    return paths.agg(
        _number(paths).alias("path_count"),
        _number(paths, F.col("is_hub")).alias("hub_paths"),
        _number(paths, ~F.col("is_hub")).alias("nonhub_paths"),
    )


def salt1d_count(
    e1: DataFrame, lookup: SizedLookup | None, e2: DataFrame | None = None, partitions: int | None = None
) -> DataFrame:
    """One row ``(path_count, shipped_rows)`` for the 1-D salted plan.

    ``shipped_rows`` counts the edges both join sides carry after salting and
    replication: each in-edge once (a null target included, as it is not a
    hub) and each out-edge ``r`` times. Counts and the join run in one job.
    """
    e2 = e1 if e2 is None else e2
    if lookup is None or lookup.rows == 0:
        left_all = _first_hop(e1, keep_null=True)
        right = _second_hop(e2)
        paths = plain_paths(e1, e2)
    else:
        left_all = _grid_in(lookup.left(_first_hop(e1, keep_null=True), "b"))
        right = _grid_out(lookup.left(_second_hop(e2), "b"))
        paths = _cell_join(left_all.where(F.col("b").isNotNull()), right, cell_partitions(lookup, partitions))
    none = F.lit(None).cast("bigint")
    parts = [
        paths.agg(_number(paths).alias("path_count"), none.alias("shipped_rows")),
        left_all.agg(none.alias("path_count"), _number(left_all).alias("shipped_rows")),
        right.agg(none.alias("path_count"), _number(right).alias("shipped_rows")),
    ]
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).agg(
        F.sum("path_count").alias("path_count"), F.sum("shipped_rows").alias("shipped_rows")
    )


def algebraic_count(profile: DataFrame) -> DataFrame:
    """One row ``path_count = sum(in_deg * out_deg)``: the path count without listing a path."""
    return profile.agg(F.coalesce(F.sum("work"), F.lit(0)).cast("bigint").alias("path_count"))


def plan_counts(
    edges: DataFrame,
    lookup: SizedLookup | None,
    lookup_1d: SizedLookup | None,
    partitions: int | None = None,
    lookup_adaptive: SizedLookup | None = None,
) -> DataFrame:
    """``(plan, path_count)`` for the plain, branch, unified and 1-D salted plans on one edge bag.

    With ``lookup_adaptive`` an ``adaptive`` row (the unified plan on adaptive
    grids) is added. Each plan joins the same bundles of edges in its own way (none is
    derived from another), so the rows agree only if every plan is exact.
    """
    first, second = (reliable_checkpoint(side) for side in bundled(edges))
    rows = [
        count_paths(plain_paths(first, second)).select(F.lit("plain").alias("plan"), "path_count"),
        branch_count(first, lookup, second, partitions=partitions).select(F.lit("branch").alias("plan"), "path_count"),
        count_paths(unified_paths(first, lookup, second, partitions=partitions)).select(F.lit("unified").alias("plan"), "path_count"),
        salt1d_count(first, lookup_1d, second, partitions=partitions).select(F.lit("salt1d").alias("plan"), "path_count"),
    ]
    if lookup_adaptive is not None:
        adaptive = count_paths(unified_paths(first, lookup_adaptive, second, partitions=partitions))
        rows.append(adaptive.select(F.lit("adaptive").alias("plan"), "path_count"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
