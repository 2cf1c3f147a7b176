"""Two hops over two different relations: customer -> part (orders) -> supplier (lineitem)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from degreegrid.operators.reach import per_end_counts
from degreegrid.runtime import table_path

# DuckDB over orders and lineitem: paths customer -> part -> supplier, per supplier.
TYPED_TWO_HOP_SQL = """
WITH cp AS (SELECT o.o_custkey AS src, l.l_partkey AS dst FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey),
ps AS (SELECT l_partkey AS src, l_suppkey AS dst FROM lineitem)
SELECT ps.dst AS supplier, COUNT(*) AS path_count FROM cp JOIN ps ON cp.dst = ps.src GROUP BY ps.dst
"""


def customer_part_edges(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """``(src = customer, dst = part)`` for every line item of an existing order."""
    o = orders.select(F.col("o_orderkey").alias("k"), F.col("o_custkey").alias("src"))
    li = lineitem.select(F.col("l_orderkey").alias("k"), F.col("l_partkey").alias("dst"))
    return li.join(o, "k").select("src", "dst")


def part_supplier_edges(lineitem: DataFrame) -> DataFrame:
    """``(src = part, dst = supplier)`` for every line item."""
    return lineitem.select(F.col("l_partkey").alias("src"), F.col("l_suppkey").alias("dst"))


def typed_two_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier, the number of customer -> part -> supplier paths.

    A line item without a supplier still ends paths; they are reported under a
    null supplier so that the counts add up to the total number of paths.
    """
    orders = spark.read.parquet(table_path(tables_dir, "orders"))
    lineitem = spark.read.parquet(table_path(tables_dir, "lineitem"))
    counts = per_end_counts(customer_part_edges(orders, lineitem), part_supplier_edges(lineitem))
    return counts.select(F.col("c").alias("supplier"), "path_count")
