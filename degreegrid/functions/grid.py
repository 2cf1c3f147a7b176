"""Grid shapes and cell coordinates as Column expressions.

A hub ``h`` with in-degree ``i`` and out-degree ``o`` gets an ``r x s`` grid of
join cells. Each in-edge ``(a, h)`` lands in one grid row chosen by ``a`` and is
copied to every column; each out-edge ``(h, c)`` lands in one column chosen by
``c`` and is copied to every row. Every (in-edge, out-edge) pair then meets in
exactly one cell, so the join stays exact while the hub's work is spread over
``r*s`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def balanced_grid(in_deg: Column, out_deg: Column, cells: int | Column) -> tuple[Column, Column]:
    """Floor-based grid proportional to ``in:out`` that never exceeds ``cells``.

    ``r0 = max(1, min(P, floor(sqrt(in*P/max(out,1)))))`` and ``s0`` likewise
    with the degrees swapped. Clamping to ``P`` before the product check keeps
    ``r*s <= P`` even when the degree ratio exceeds ``P``; if ``r0*s0 > P`` both
    sides shrink by ``sqrt(P/(r0*s0))``. ``cells`` may be a column, giving each
    row its own budget.
    """
    p = cells.cast("double") if isinstance(cells, Column) else F.lit(float(cells))
    i = in_deg.cast("double")
    o = out_deg.cast("double")
    r0 = F.greatest(F.lit(1.0), F.least(p, F.floor(F.sqrt(i * p / F.greatest(o, F.lit(1.0))))))
    s0 = F.greatest(F.lit(1.0), F.least(p, F.floor(F.sqrt(o * p / F.greatest(i, F.lit(1.0))))))
    over = r0 * s0 > p
    f = F.sqrt(p / (r0 * s0))
    r = F.when(over, F.greatest(F.lit(1.0), F.floor(r0 * f))).otherwise(r0)
    s = F.when(over, F.greatest(F.lit(1.0), F.floor(s0 * f))).otherwise(s0)
    return r.cast("int"), s.cast("int")


def rounded_grid(in_deg: Column, out_deg: Column, cells: int) -> tuple[Column, Column]:
    """Rounded, uncapped grid: ``r = max(1, round(sqrt(in*P/(out+1))))``.

    Halves round up. ``r*s`` may exceed ``P`` (for example 898 x 6661 gives
    4 x 27); use :func:`balanced_grid` when the cap matters.
    """
    p = F.lit(float(cells))
    i = in_deg.cast("double")
    o = out_deg.cast("double")
    r = F.greatest(F.lit(1.0), F.round(F.sqrt(i * p / (o + F.lit(1.0)))))
    s = F.greatest(F.lit(1.0), F.round(F.sqrt(o * p / (i + F.lit(1.0)))))
    return r.cast("int"), s.cast("int")


def adaptive_cells(work: Column, target_cell_work: int, max_cells: int | None = None) -> Column:
    """Cells a hub needs so that each holds about ``target_cell_work`` paths.

    ``ceil(work / target)``, one at least. A fixed budget ``P`` leaves a hub with
    ``10^12`` paths at ``10^10`` paths per cell however many executors the cluster
    has; this budget grows with the hub instead. ``max_cells`` limits it if given.
    """
    need = F.greatest(F.lit(1).cast("long"), F.ceil(work.cast("double") / F.lit(float(target_cell_work))))
    return need if max_cells is None else F.least(F.lit(max_cells).cast("long"), need)


def adaptive_grid(
    in_deg: Column, out_deg: Column, work: Column, target_cell_work: int, max_cells: int | None = None
) -> tuple[Column, Column]:
    """The balanced grid under the per-hub budget of :func:`adaptive_cells`.

    A side never has more parts than the hub has edges on it, so an edge is copied
    about ``sqrt(work / target)`` times.
    """
    r, s = balanced_grid(in_deg, out_deg, adaptive_cells(work, target_cell_work, max_cells))
    one = F.lit(1).cast("long")
    return F.least(r, F.greatest(in_deg, one)).cast("int"), F.least(s, F.greatest(out_deg, one)).cast("int")


def salt1d_grid(cells: int) -> tuple[Column, Column]:
    """One-dimensional salting as a degenerate grid: ``P`` rows, one column."""
    return F.lit(cells).cast("int"), F.lit(1).cast("int")


def cell_coordinate(key: Column, size: Column) -> Column:
    """A coordinate in ``0..size-1`` chosen by ``key`` alone.

    ``pmod`` keeps the result non-negative for every hash value, including the
    smallest 64-bit one, so no edge ever falls outside the grid. A null key
    hashes to the seed and therefore also gets a valid coordinate. xxhash64 is
    independent of the Murmur3 hash that shuffles use, so the coordinate does
    not correlate with the shuffle partition of the cell.
    """
    return F.pmod(F.xxhash64(key), size.cast("long")).cast("int")


def all_coordinates(size: Column) -> Column:
    """Every coordinate ``0..size-1`` as an array, for replication by explode."""
    return F.sequence(F.lit(0), size - F.lit(1))
