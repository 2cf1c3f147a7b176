"""Jobs that build benchmark graphs from their specifications (table ``graph_specs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from degreegrid.operators.profile import degree_profile
from degreegrid.runtime import table_path
from degreegrid.sources import generate as GEN


# DuckDB over graph_specs: the small noise-free compute-skewed graph.
GEN_COMPUTE_SKEW_SMALL_SQL = """
WITH p AS (SELECT * FROM graph_specs WHERE name = 'compute_skew_small')
SELECT 200000 + i AS src, i % p.n_hubs AS dst FROM p, range(p.n_hubs * p.hub_fan_in) t(i)
UNION ALL
SELECT i % p.n_hubs AS src, 300000 + i AS dst FROM p, range(p.n_hubs * p.hub_fan_out) t(i)
"""


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "graph_specs"))


def gen_compute_skew(spark: SparkSession, tables_dir: str, name: str = "compute_skew") -> DataFrame:
    """``(src, dst, role)`` of the seeded compute-skewed graph."""
    return GEN.compute_skew_graph(spark, GEN.read_spec(_specs(spark, tables_dir), name))


def gen_compute_skew_small(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst)`` of the small noise-free compute-skewed graph."""
    return GEN.small_skew_graph(spark, GEN.read_spec(_specs(spark, tables_dir), "compute_skew_small"))


def gen_uniform(spark: SparkSession, tables_dir: str, name: str = "uniform_control") -> DataFrame:
    """``(src, dst)`` of the uniform control graph."""
    return GEN.uniform_graph(spark, GEN.read_spec(_specs(spark, tables_dir), name))


def gen_byte_skew(spark: SparkSession, tables_dir: str, name: str = "byte_skew") -> DataFrame:
    """``(src, dst, payload)`` of the byte-skewed graph."""
    return GEN.byte_skew_graph(spark, GEN.read_spec(_specs(spark, tables_dir), name))


def gen_degree_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per compute-skew or uniform specification: edges, maximum degrees and work, hubs and hub paths."""
    parts = []
    for spec in GEN.read_specs(_specs(spark, tables_dir), ("compute_skew", "uniform")):
        edges = GEN.build_graph(spark, spec)
        prof = degree_profile(edges)
        hub = F.col("work") > F.lit(spec.work_threshold)
        parts.append(
            prof.agg(
                F.max("in_deg").alias("max_in"),
                F.max("out_deg").alias("max_out"),
                F.max("work").alias("max_work"),
                F.count(F.when(hub, 1)).alias("hubs"),
                F.sum(F.when(hub, F.col("work")).otherwise(F.lit(0))).alias("hub_paths"),
                F.sum("out_deg").alias("edges"),
            ).select(F.lit(spec.name).alias("name"), "*")
        )
    if not parts:
        return spark.createDataFrame(
            [], "name string, edges bigint, max_in bigint, max_out bigint, max_work bigint, hubs bigint, hub_paths bigint"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    z = F.lit(0).cast("bigint")
    return out.select(
        "name",
        F.coalesce(F.col("edges").cast("bigint"), z).alias("edges"),
        F.col("max_in").cast("bigint"),
        F.col("max_out").cast("bigint"),
        F.col("max_work").cast("bigint"),
        F.col("hubs").cast("bigint"),
        F.coalesce(F.col("hub_paths").cast("bigint"), z).alias("hub_paths"),
    )
