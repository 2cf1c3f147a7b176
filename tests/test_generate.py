import pytest
from pyspark.sql import functions as F

from degreegrid.operators.profile import degree_profile
from degreegrid.operators.two_hop import algebraic_count
from degreegrid.sources import generate as GEN


def _spec(**kw):
    base = dict(name="t", kind="compute_skew", n_vertices=0, noise_edges=0, n_hubs=5, hub_fan_in=50, hub_fan_out=50,
                heavy_key_bytes=None, seed=7, p_cells=100, work_threshold=500)
    base.update(kw)
    return GEN.GraphSpec(**base)


def test_small_compute_skew_graph(spark):
    e = GEN.small_skew_graph(spark, _spec())
    assert e.count() == 500 and e.distinct().count() == 500
    assert algebraic_count(degree_profile(e)).first().path_count == 12500


def test_compute_skew_is_seeded_and_sized(spark):
    spec = _spec(n_vertices=1000, noise_edges=5000, n_hubs=3, hub_fan_in=20, hub_fan_out=10, seed=42)
    a = GEN.compute_skew_graph(spark, spec)
    b = GEN.compute_skew_graph(spark, spec).repartition(3)
    assert a.count() == 5000 + 3 * 30
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    noise = a.where(F.col("role") == "noise")
    assert noise.where((F.col("src") >= 1000) | (F.col("dst") >= 1000) | (F.col("src") < 0)).count() == 0
    other = GEN.compute_skew_graph(spark, _spec(n_vertices=1000, noise_edges=5000, n_hubs=0, seed=43))
    assert sorted(map(tuple, other.select("src", "dst").collect())) != sorted(map(tuple, noise.select("src", "dst").collect()))


def test_uniform_graph_is_regular(spark):
    e = GEN.uniform_graph(spark, _spec(kind="uniform", n_vertices=101, noise_edges=1010, n_hubs=0))
    prof = degree_profile(e)
    assert e.count() == 1010 and e.distinct().count() == 1010
    assert e.where(F.col("src") == F.col("dst")).count() == 0
    assert prof.where((F.col("in_deg") != 10) | (F.col("out_deg") != 10)).count() == 0


def test_byte_skew_graph(spark):
    spec = _spec(kind="byte_skew", n_vertices=1000, noise_edges=20000, n_hubs=1, hub_fan_in=0, hub_fan_out=0,
                 heavy_key_bytes=200000, work_threshold=250000)
    g = GEN.byte_skew_graph(spark, spec)
    heavy = g.where(F.col("dst") == 0).agg(F.sum(F.length("payload"))).first()[0]
    assert heavy >= 200000
    assert g.where(F.col("dst") != 0).agg(F.max(F.length("payload"))).first()[0] <= 64
    w = degree_profile(g.select("src", "dst")).where(F.col("id") == 0).first().work
    assert w <= 250000


def test_uniform_graph_needs_enough_vertices(spark):
    with pytest.raises(ValueError, match="tight"):
        GEN.uniform_graph(spark, _spec(name="tight", kind="uniform", n_vertices=5, noise_edges=50, n_hubs=0))
