"""Size-checked lookup joins of a large edge side against a keyed vertex table.

Attaching a per-vertex value (a hub grid, a degree) to edges is a join on a
key that may be extremely hot: one vertex can be the target of a third of all
rows. A shuffle join would send all of those rows to one task, so the table is
broadcast instead, but only after its size has been checked. When the table
has more rows than ``max_broadcast_rows``, its heaviest keys (by ``weight``)
are broadcast and only the remaining, individually light keys go through a
shuffle join; the hot rows of the edge side never enter that shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.operators.rank_select import value_at_rank
from degreegrid.runtime import reliable_checkpoint

DEFAULT_BROADCAST_ROWS = 1_000_000
_KEY = "__lookup_key"


def _hot_condition(table: DataFrame, weight: str | None, budget: int) -> F.Column:
    """Rows whose weight puts them among the ``budget`` heaviest, never more than ``budget`` rows.

    The cut is the ``budget``-th largest weight, found by radix selection (no
    sort-and-limit that would merge ``budget`` rows of every partition in one
    task). Keys tied at the cut are kept only when all of them fit; otherwise
    they join through the shuffled remainder, which is exact for any key.
    """
    if weight is None or budget < 1:
        return F.lit(False)
    cut = value_at_rank(table, weight, budget, descending=True)
    if cut is None:
        return F.col(weight).isNotNull()
    if cut.total - cut.below <= budget:
        return F.col(weight) >= F.lit(cut.value)
    return F.col(weight) > F.lit(cut.value)


@dataclass
class SizedLookup:
    """A keyed table split into a broadcast part and an optional shuffled remainder."""

    hot: DataFrame
    cold: DataFrame | None
    rows: int
    values: tuple[str, ...]

    @classmethod
    def build(
        cls,
        table: DataFrame,
        key: str = "id",
        weight: str | None = None,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    ) -> "SizedLookup":
        """Materialize ``table`` in the shared checkpoint folder, count it and split it.

        ``weight`` orders keys by how many edge rows they attract; the heaviest
        ``max_broadcast_rows`` keys are broadcast when the table is larger.
        """
        values = tuple(c for c in table.columns if c not in (key, weight))
        t = reliable_checkpoint(table.withColumnRenamed(key, _KEY))
        rows = t.count()
        if rows <= max_broadcast_rows:
            return cls(hot=t.select(_KEY, *values), cold=None, rows=rows, values=values)
        hot = reliable_checkpoint(t.where(_hot_condition(t, weight, max_broadcast_rows)).select(_KEY, *values))
        cold = t.join(F.broadcast(hot.select(_KEY)), _KEY, "left_anti").select(_KEY, *values)
        return cls(hot=hot, cold=cold, rows=rows, values=values)

    def total(self, value: F.Column) -> int:
        """Sum of a whole-number expression over all rows of the table."""
        parts = [self.hot] if self.cold is None else [self.hot, self.cold]
        return sum(p.agg(F.sum(value)).first()[0] or 0 for p in parts)

    def _hot_keys(self) -> DataFrame:
        return F.broadcast(self.hot.select(_KEY))

    def left(self, big: DataFrame, big_key: str) -> DataFrame:
        """``big`` with the table's columns attached (null where the key is absent)."""
        cond = F.col(big_key) == F.col(_KEY)
        if self.cold is None:
            return big.join(F.broadcast(self.hot), cond, "left").drop(_KEY)
        matched = big.join(F.broadcast(self.hot), cond, "inner").drop(_KEY)
        rest = big.join(self._hot_keys(), cond, "left_anti").join(self.cold, cond, "left").drop(_KEY)
        return matched.unionByName(rest)

    def inner(self, big: DataFrame, big_key: str) -> DataFrame:
        """Rows of ``big`` whose key is in the table, with the table's columns."""
        cond = F.col(big_key) == F.col(_KEY)
        matched = big.join(F.broadcast(self.hot), cond, "inner").drop(_KEY)
        if self.cold is None:
            return matched
        rest = big.join(self._hot_keys(), cond, "left_anti").join(self.cold, cond, "inner").drop(_KEY)
        return matched.unionByName(rest)

    def anti(self, big: DataFrame, big_key: str) -> DataFrame:
        """Rows of ``big`` whose key is not in the table (a null key is never in it)."""
        cond = F.col(big_key) == F.col(_KEY)
        rest = big.join(self._hot_keys(), cond, "left_anti")
        if self.cold is None:
            return rest
        return rest.join(self.cold.select(_KEY), cond, "left_anti")
