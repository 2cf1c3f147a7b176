"""Ends to leave out of the paths of an edge, carried by the edge itself.

Most paths of a large graph lead to new ends. To find the few that do not, all paths would
have to be shuffled to where the direct edges are. Instead an edge ``a -> b`` carries those
ends of ``b`` that ``a`` already has an edge to, so that a path is judged where it is built.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from degreegrid.functions.grid import cell_coordinate

KNOWN_ENDS = "known_ends"


def _slot(end: Column, slots: Column) -> Column:
    # Not the hash of the grid, which all ends of a grid column share in part.
    return F.pmod(F.hash(end), slots)


def slotted(ends: Column) -> Column:
    """A list of ends dealt to as many slots as each then holds, so that a look-up reads one short list."""

    def deal(ends: Column) -> Column:
        slots = F.greatest(F.ceil(F.sqrt(F.size(ends))), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), slots - 1), lambda i: F.filter(ends, lambda end: _slot(end, slots) == i))

    # Through an array of one, so that the list is computed once and not for every slot.
    return F.get(F.transform(F.array(ends), deal), 0)


def in_column(column: Column, columns: Column) -> Column:
    """The known ends that one column of a hub's grid holds; an edge that is copied to all columns takes only these to each."""
    own = F.filter(F.flatten(KNOWN_ENDS), lambda end: cell_coordinate(end, columns) == column)
    return F.when(columns > 1, slotted(own)).otherwise(F.col(KNOWN_ENDS))


def is_known(end: str) -> Column:
    """Whether a path that carries ``known_ends`` ends at one of them; never for a null end."""
    slots = F.col(KNOWN_ENDS)
    return F.coalesce(F.array_contains(F.get(slots, _slot(F.col(end), F.size(slots))), F.col(end)), F.lit(False))
