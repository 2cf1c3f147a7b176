"""degreegrid: skew-aware two-hop path queries on Spark.

The library profiles the vertices of a directed edge table, finds the few
vertices whose in-degree times out-degree dominates a two-hop join, spreads
each of them over a degree-balanced grid of join cells, and evaluates
``(a)->(b)->(c)`` exactly with plain, branched, single-pass and
one-dimensional-salted plans. Everything is written with the DataFrame API and
built-in Spark SQL functions.
"""

__version__ = "0.1.0"
