"""Parsing and normalisation of raw text fields, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE_EDGES = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(c, _SPACE_EDGES, "")


def parse_vertex_id(c: Column) -> Column:
    """A vertex id from text: a plain decimal digit string within BIGINT range, else null.

    ``' 123'`` parses (white space is trimmed); ``'u123'``, ``'123.0'``, ``'+1'``
    and out-of-range digit strings are null.
    """
    digits = F.regexp_extract(c, r"^\s*([0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_rating(c: Column) -> Column:
    """A signed rating from text: an integer in -10..10 other than 0, else null.

    A leading ``+`` and a fraction made only of zeros (``'3.0'``) are accepted,
    also in front of a negative value (``'+-3'`` reads as -3); ``'NaN'``,
    ``'ten'``, ``'11'``, ``'3.5'`` and empty text are not.
    """
    whole = F.regexp_extract(c, r"^\s*\+?(-?[0-9]+)(?:\.0+)?\s*$", 1)
    v = F.when(whole != "", whole.try_cast("int"))
    return F.when(v.between(-10, 10) & (v != 0), v)


def parse_epoch_or_iso(c: Column) -> Column:
    """A UTC timestamp from epoch seconds (with or without fraction) or ISO-8601 text.

    Missing, unparsable and negative times give null.
    """
    t = strip_space(c)
    micros = (t.try_cast("decimal(38,6)") * F.lit(1000000)).try_cast("bigint")
    epoch = F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), F.timestamp_micros(micros))
    # Text without a zone is UTC, whatever the session's time zone.
    zoned = (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9:.]+$"), F.concat(t, F.lit("Z")))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9:.]+)?(Z|[+-][0-9]{2}:?[0-9]{2})$"), t)
    )
    ts = F.coalesce(epoch, zoned.try_cast("timestamp"))
    return F.when(F.unix_micros(ts) >= 0, ts)


def normalize_origin(c: Column) -> Column:
    """Channel name: trimmed, lower case, ``-`` turned into ``_``; ``campaign=...`` becomes ``campaign``."""
    t = F.regexp_replace(F.lower(strip_space(c)), "-", "_")
    return F.when(t.startswith("campaign="), F.lit("campaign")).otherwise(t)
