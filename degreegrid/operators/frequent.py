"""Hubs found without a degree profile of the whole graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.operators.hubs import DEFAULT_THETA
from degreegrid.operators.lookup import SizedLookup
from degreegrid.operators.profile import degree_profile

# Counters of one summary, and edges a counter stands for: a summary misses at most 3.5 edges of
# every so many, and an account may be left out whose edges are fewer than twice what is missed.
# A celebrity takes one counter, and its edges add nothing to what is missed.
COUNTERS = 65_536
MISSED = 7


def _frequent(edges: DataFrame, end: str, more_than: float) -> DataFrame:
    """``(id)``: all accounts at ``end`` of more than ``more_than`` edges, and perhaps a few others.

    Accounts are dealt to as many summaries of frequent items as it takes for none to be missed.
    """
    ends = edges.where(F.col(end).isNotNull()).select(F.col(end).alias("id"))
    summaries = math.ceil(MISSED * ends.count() / (more_than * COUNTERS)) * 2 or 1
    top = F.expr(f"approx_top_k(id, {COUNTERS}, {COUNTERS})").alias("top")
    found = ends.groupBy(F.pmod(F.xxhash64("id"), F.lit(summaries)).alias("summary")).agg(top)
    return found.select(F.explode("top").alias("t")).where(F.col("t.count") > more_than / 2).select("t.item").toDF("id")


def frequent_hubs(edges: DataFrame, theta: int = DEFAULT_THETA) -> DataFrame:
    """``(id, in_deg, out_deg, work)`` of the vertices with more than ``theta`` two-hop paths through them.

    Such a vertex has more in-edges or more out-edges than the root of ``theta``. Summaries
    of frequent items, merged from all partitions, name the candidates, and only their edges
    are counted exactly. So what is shuffled follows the number of hubs, not of accounts.
    """
    root = math.sqrt(max(theta, 1))
    named = _frequent(edges, "src", root).union(_frequent(edges, "dst", root)).distinct()
    named = SizedLookup.build(named)
    profile = degree_profile(named.inner(edges, "dst").select(F.lit(None).cast("bigint").alias("src"), "dst"), named.inner(edges, "src"))
    return profile.where(F.col("work") > theta)
