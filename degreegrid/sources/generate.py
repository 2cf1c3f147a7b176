"""Seeded synthetic graphs for skew benchmarks, built on ``spark.range``.

Randomness comes from ``xxhash64(id, seed, stream)`` instead of ``rand()``, so
a graph depends only on its parameters and seed, never on how many partitions
or executors build it. Every generator is a distributed ``range`` plus column
arithmetic; nothing is assembled on the Spark driver.

Specification rows (``graph_specs``) carry: ``kind`` (compute_skew, uniform,
byte_skew), ``n_vertices`` and ``noise_edges`` for the uniform noise, ``n_hubs``
with ``hub_fan_in`` and ``hub_fan_out`` leaf edges per hub, ``heavy_key_bytes``,
``seed``, the cell budget ``p_cells`` and the hub ``work_threshold``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Leaf ids of hub in-edges start here; hub out-edge leaves start at OUT_LEAF_BASE.
IN_LEAF_BASE = 200_000
OUT_LEAF_BASE = 300_000
# Sources of the payload-carrying edges into the heavy key of a byte-skewed graph.
HEAVY_SOURCE_BASE = 400_000
HEAVY_ROWS = 100
MAX_NOISE_PAYLOAD = 64


@dataclass(frozen=True)
class GraphSpec:
    name: str
    kind: str
    n_vertices: int
    noise_edges: int
    n_hubs: int
    hub_fan_in: int
    hub_fan_out: int
    heavy_key_bytes: int | None
    seed: int
    p_cells: int
    work_threshold: int


def read_spec(specs: DataFrame, name: str) -> GraphSpec:
    """The parameters of one named specification (a single small row read as parameters)."""
    row = specs.where(F.col("name") == name).first()
    if row is None:
        raise ValueError(f"no graph specification named {name!r}")
    return GraphSpec(**{f: row[f] for f in GraphSpec.__dataclass_fields__})


def read_specs(specs: DataFrame, kinds: tuple[str, ...]) -> list[GraphSpec]:
    """All specifications of the given kinds, ordered by id."""
    rows = specs.where(F.col("kind").isin(*kinds)).orderBy("spec_id").collect()
    return [GraphSpec(**{f: r[f] for f in GraphSpec.__dataclass_fields__}) for r in rows]


def _uniform_id(seed: int, stream: int, n: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(stream)), F.lit(n)).cast("bigint")


def _partitions(rows: int) -> int:
    per = 250_000
    return max(1, math.ceil(rows / per))


def noise_edges(spark: SparkSession, n_vertices: int, n_edges: int, seed: int) -> DataFrame:
    """``n_edges`` edges with both ends drawn uniformly and independently from ``0..n_vertices-1``."""
    if n_edges <= 0 or n_vertices <= 0:
        return spark.range(0).select(F.col("id").alias("src"), F.col("id").alias("dst"))
    base = spark.range(0, n_edges, 1, _partitions(n_edges))
    return base.select(_uniform_id(seed, 1, n_vertices).alias("src"), _uniform_id(seed, 2, n_vertices).alias("dst"))


def hub_edges(spark: SparkSession, n_hubs: int, fan_in: int, fan_out: int) -> DataFrame:
    """Leaf edges of hubs ``0..n_hubs-1`` with a ``role`` column.

    In-edge ``i`` runs from ``IN_LEAF_BASE + i`` to hub ``i mod n_hubs``; out-edge
    ``i`` from hub ``i mod n_hubs`` to ``OUT_LEAF_BASE + i``. Leaves are distinct
    and never shared between hubs.
    """
    ins = spark.range(0, n_hubs * fan_in).select(
        (F.lit(IN_LEAF_BASE) + F.col("id")).alias("src"), F.pmod(F.col("id"), F.lit(n_hubs)).alias("dst"),
        F.lit("hub_in").alias("role"),
    )
    outs = spark.range(0, n_hubs * fan_out).select(
        F.pmod(F.col("id"), F.lit(n_hubs)).alias("src"), (F.lit(OUT_LEAF_BASE) + F.col("id")).alias("dst"),
        F.lit("hub_out").alias("role"),
    )
    return ins.unionByName(outs)


def compute_skew_graph(spark: SparkSession, spec: GraphSpec) -> DataFrame:
    """``(src, dst, role)``: uniform noise plus hubs with many leaf in- and out-edges."""
    noise = noise_edges(spark, spec.n_vertices, spec.noise_edges, spec.seed).withColumn("role", F.lit("noise"))
    if spec.n_hubs <= 0:
        return noise
    return noise.unionByName(hub_edges(spark, spec.n_hubs, spec.hub_fan_in, spec.hub_fan_out))


def _coprime_step(m: int) -> int:
    step = max(2, int(math.isqrt(max(m, 1))) + 1)
    while math.gcd(step, m) != 1:
        step += 1
    return step


def uniform_graph(spark: SparkSession, spec: GraphSpec) -> DataFrame:
    """Every vertex ``v`` gets exactly ``d = noise_edges // n`` out-edges and ``d`` in-edges.

    Edge ``k`` of ``v`` goes to ``(v + off_k) mod n`` with ``d`` distinct offsets
    in ``1..n-1`` derived from the seed, so there are no self-loops and no
    repeated pairs, and every vertex is hit once per offset.
    """
    n = spec.n_vertices
    d = spec.noise_edges // n if n > 0 else 0
    if n <= 1 or d <= 0:
        return spark.range(0).select(F.col("id").alias("src"), F.col("id").alias("dst"))
    if d > n - 1:
        raise ValueError(f"graph {spec.name!r}: {d} distinct edges per vertex need more than {n} vertices")
    step = _coprime_step(n - 1)
    start = spec.seed % (n - 1)
    base = spark.range(0, n * d, 1, _partitions(n * d))
    v = F.floor(F.col("id") / F.lit(d)).cast("bigint")
    k = F.pmod(F.col("id"), F.lit(d))
    off = F.lit(1) + F.pmod(F.lit(start) + k * F.lit(step), F.lit(n - 1))
    return base.select(v.alias("src"), F.pmod(v + off, F.lit(n)).cast("bigint").alias("dst"))


def byte_skew_graph(spark: SparkSession, spec: GraphSpec) -> DataFrame:
    """``(src, dst, payload)``: uniform noise with short payloads plus one heavy key, vertex 0.

    Noise rows carry 0..64 characters. ``HEAVY_ROWS`` extra edges into vertex 0
    carry payloads totalling at least ``heavy_key_bytes``, so the key is heavy
    in bytes while its two-hop work stays small. They are seeded hex digits, which
    stay as heavy when a shuffle compresses them.
    """
    noise = noise_edges(spark, spec.n_vertices, spec.noise_edges, spec.seed)
    length = F.pmod(F.xxhash64(F.col("src"), F.col("dst"), F.lit(spec.seed), F.lit(3)), F.lit(MAX_NOISE_PAYLOAD + 1))
    noise = noise.select("src", "dst", F.repeat(F.lit("n"), length.cast("int")).alias("payload"))
    heavy_bytes = spec.heavy_key_bytes or 0
    per_row = -(-heavy_bytes // HEAVY_ROWS) if heavy_bytes > 0 else 0
    digits = F.transform(
        F.sequence(F.lit(1), F.lit(-(-per_row // 16))), lambda i: F.lpad(F.hex(F.xxhash64("id", i, F.lit(spec.seed))), 16, "0")
    )
    heavy = spark.range(0, HEAVY_ROWS if heavy_bytes > 0 else 0).select(
        (F.lit(HEAVY_SOURCE_BASE) + F.col("id")).alias("src"),
        F.lit(0).cast("bigint").alias("dst"),
        F.array_join(digits, "").alias("payload"),
    )
    return noise.unionByName(heavy)


def small_skew_graph(spark: SparkSession, spec: GraphSpec) -> DataFrame:
    """``(src, dst)`` of a noise-free compute-skewed graph: hubs and their leaves only."""
    return hub_edges(spark, spec.n_hubs, spec.hub_fan_in, spec.hub_fan_out).select("src", "dst")


def build_graph(spark: SparkSession, spec: GraphSpec) -> DataFrame:
    """``(src, dst)`` edges of any specification kind."""
    if spec.kind == "compute_skew":
        return compute_skew_graph(spark, spec).select("src", "dst")
    if spec.kind == "uniform":
        return uniform_graph(spark, spec)
    if spec.kind == "byte_skew":
        return byte_skew_graph(spark, spec).select("src", "dst")
    raise ValueError(f"unknown graph kind {spec.kind!r}")
