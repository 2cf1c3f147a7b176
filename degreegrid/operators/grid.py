"""Hub grids: shapes, communication cost, replication and per-cell workload.

A hub with an ``r x s`` grid ships each in-edge ``s`` times and each out-edge
``r`` times, so its cost is ``in*s + out*r`` rows instead of ``in + out``;
in exchange its ``in*out`` paths are spread over up to ``r*s`` join cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from degreegrid.functions.grid import (
    adaptive_cells,
    adaptive_grid,
    all_coordinates,
    balanced_grid,
    cell_coordinate,
    rounded_grid,
    salt1d_grid,
)
from degreegrid.operators.hubs import DEFAULT_CELLS
from degreegrid.operators.lookup import SizedLookup

POLICIES = ("balanced", "rounded", "salt1d")


def grid_shape(policy: str, cells: int) -> tuple[Column, Column]:
    """``(r, s)`` columns for a row holding ``in_deg`` and ``out_deg``."""
    if policy == "balanced":
        return balanced_grid(F.col("in_deg"), F.col("out_deg"), cells)
    if policy == "rounded":
        return rounded_grid(F.col("in_deg"), F.col("out_deg"), cells)
    if policy == "salt1d":
        return salt1d_grid(cells)
    raise ValueError(f"unknown grid policy {policy!r}; expected one of {POLICIES}")


def hub_grid(hubs: DataFrame, cells: int = DEFAULT_CELLS, policy: str = "balanced") -> DataFrame:
    """``(id, in_deg, out_deg, work, r, s)`` for every hub under the given grid policy."""
    r, s = grid_shape(policy, cells)
    return hubs.select("id", "in_deg", "out_deg", "work", r.alias("r"), s.alias("s"))


def adaptive_hub_grid(hubs: DataFrame, target_cell_work: int, max_cells: int | None = None) -> DataFrame:
    """``(id, in_deg, out_deg, work, cells, r, s, mean_cell_work)`` with a budget that follows each hub's work.

    ``cells`` is the hub's budget (``ceil(work/target)``),
    ``r x s`` its balanced grid within that budget and ``mean_cell_work`` the
    paths per cell when the hash spreads edges evenly. The result feeds
    :func:`grid_lookup` like any other grid.
    """
    i, o, w = F.col("in_deg"), F.col("out_deg"), F.col("work")
    r, s = adaptive_grid(i, o, w, target_cell_work, max_cells)
    return hubs.select(
        "id", "in_deg", "out_deg", "work",
        adaptive_cells(w, target_cell_work, max_cells).alias("cells"), r.alias("r"), s.alias("s"),
    ).withColumn("mean_cell_work", F.ceil(F.col("work") / (F.col("r") * F.col("s"))).cast("bigint"))


def adaptive_lookup(profile: DataFrame, target_cell_work: int) -> SizedLookup:
    """Grid lookup of the vertices above ``target_cell_work`` paths; all others keep one cell."""
    return grid_lookup(adaptive_hub_grid(profile.where(F.col("work") > target_cell_work), target_cell_work))


def grid_lookup(grid: DataFrame, max_broadcast_rows: int | None = None) -> SizedLookup:
    """Size-checked lookup of ``(r, s)`` by vertex id, heaviest vertices broadcast first."""
    table = grid.select("id", "r", "s", (F.col("in_deg") + F.col("out_deg")).alias("load"))
    kwargs = {} if max_broadcast_rows is None else {"max_broadcast_rows": max_broadcast_rows}
    return SizedLookup.build(table, key="id", weight="load", **kwargs)


def grid_cost(grid: DataFrame, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Rows shipped per hub with no splitting, with 1-D salting (``P x 1``) and with its grid."""
    i, o = F.col("in_deg"), F.col("out_deg")
    cost_1d = i + F.lit(cells) * o
    cost_2d = i * F.col("s") + o * F.col("r")
    return grid.select(
        "id",
        "r",
        "s",
        (i + o).alias("cost_none"),
        cost_1d.cast("bigint").alias("cost_1d"),
        cost_2d.cast("bigint").alias("cost_2d"),
        F.when(cost_2d > 0, cost_1d.cast("double") / cost_2d).alias("ratio_1d_2d"),
    )


def grid_policy_compare(hubs: DataFrame, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Balanced, rounded and 1-D grids of each hub side by side, with cell counts."""
    rb, sb = balanced_grid(F.col("in_deg"), F.col("out_deg"), cells)
    rr, sr = rounded_grid(F.col("in_deg"), F.col("out_deg"), cells)
    r1, s1 = salt1d_grid(cells)
    return hubs.select(
        "id", rb.alias("r_bal"), sb.alias("s_bal"), rr.alias("r_round"), sr.alias("s_round"),
        r1.alias("r_1d"), s1.alias("s_1d"),
    ).select(
        "*",
        (F.col("r_bal") * F.col("s_bal")).alias("cells_bal"),
        (F.col("r_round") * F.col("s_round")).alias("cells_round"),
        (F.col("r_round") * F.col("s_round") > F.lit(cells)).alias("over_cap"),
    )


def replication_overhead(profile: DataFrame, theta: int, cells: int = DEFAULT_CELLS) -> DataFrame:
    """One row: hubs, extra rows the grid ships, edge count, their ratio, hub and total work.

    Evaluated as one aggregation over the degree profile: a hub ships
    ``in*(s-1) + out*(r-1)`` extra rows. ``edges`` is the number of edge rows,
    which is the summed out-degree (every row has a source).
    """
    r, s = balanced_grid(F.col("in_deg"), F.col("out_deg"), cells)
    hub = F.col("work") > F.lit(theta)
    extra = F.col("in_deg") * (s - 1) + F.col("out_deg") * (r - 1)
    one = profile.agg(
        F.count(F.when(hub, 1)).alias("hubs"),
        F.sum(F.when(hub, extra).otherwise(F.lit(0))).alias("extra_rows"),
        F.sum("out_deg").alias("edges"),
        F.sum(F.when(hub, F.col("work")).otherwise(F.lit(0))).alias("hub_work"),
        F.sum("work").alias("total_work"),
    )
    z = F.lit(0).cast("bigint")
    return one.select(
        F.col("hubs").cast("bigint").alias("hubs"),
        F.coalesce(F.col("extra_rows").cast("bigint"), z).alias("extra_rows"),
        F.coalesce(F.col("edges").cast("bigint"), z).alias("edges"),
        F.when(F.col("edges") > 0, F.col("extra_rows") / F.col("edges")).alias("overhead"),
        F.coalesce(F.col("hub_work").cast("bigint"), z).alias("hub_work"),
        F.coalesce(F.col("total_work").cast("bigint"), z).alias("total_work"),
    )


def salt_in(edges: DataFrame, lookup: SizedLookup) -> DataFrame:
    """In-edges of each hub, one grid row chosen by ``src``, copied to every column."""
    hub_in = lookup.inner(edges.select("src", "dst"), "dst")
    return hub_in.select(
        "src",
        "dst",
        cell_coordinate(F.col("src"), F.col("r")).alias("r_coord"),
        F.explode(all_coordinates(F.col("s"))).alias("s_coord"),
    )


def salt_out(edges: DataFrame, lookup: SizedLookup) -> DataFrame:
    """Out-edges of each hub, one grid column chosen by ``dst`` (null too), copied to every row."""
    hub_out = lookup.inner(edges.select("src", "dst"), "src")
    return hub_out.select(
        "src",
        "dst",
        F.explode(all_coordinates(F.col("r"))).alias("r_coord"),
        cell_coordinate(F.col("dst"), F.col("s")).alias("s_coord"),
    )


def cell_work(edges: DataFrame, lookup: SizedLookup) -> DataFrame:
    """Per hub: cells that receive work, total work (``in*out``) and the largest cell's work.

    In-edges are counted per grid row and out-edges per grid column; a cell's
    work is the product. Per hub this pairs at most ``r`` rows with ``s``
    columns, a bounded ``r*s`` rows, never edges with edges.
    """
    rows = (
        lookup.inner(edges.select("src", "dst"), "dst")
        .select(F.col("dst").alias("id"), "r", "s", cell_coordinate(F.col("src"), F.col("r")).alias("i"))
        .groupBy("id", "r", "s", "i")
        .agg(F.count(F.lit(1)).alias("n_in"))
    )
    cols = (
        lookup.inner(edges.select("src", "dst"), "src")
        .select(F.col("src").alias("id"), cell_coordinate(F.col("dst"), F.col("s")).alias("j"))
        .groupBy("id", "j")
        .agg(F.count(F.lit(1)).alias("n_out"))
    )
    cellw = rows.join(cols, "id").select("id", "r", "s", (F.col("n_in") * F.col("n_out")).alias("w"))
    return cellw.groupBy("id", "r", "s").agg(
        F.count(F.when(F.col("w") > 0, 1)).cast("bigint").alias("cells"),
        F.sum("w").cast("bigint").alias("work_total"),
        F.max("w").cast("bigint").alias("max_cell_work"),
    )
