"""Jobs over small tables made for the test, with results worked out by hand."""

import pytest

from degreegrid.plans import follows_jobs, generator_jobs

# Made-up ratings: user 6 reaches 3 through 1 and 2; the last row is no trust edge.
RATINGS = [("6", "1"), ("6", "2"), ("1", "3"), ("2", "3"), ("1", "2"), ("3", "6"), ("4", "6")]


@pytest.fixture
def ratings(spark, tmp_path):
    rows = [(s, d, "5", "100") for s, d in RATINGS] + [("6", "9", "-3", "100")]
    spark.createDataFrame(rows, "src string, dst string, rating string, time string").write.parquet(f"{tmp_path}/trust_ratings.parquet")
    return str(tmp_path)


def test_approximate_topology(spark, tmp_path):
    pairs = [(i, 0) for i in range(1, 101)] + [(0, 1)]
    follows = spark.createDataFrame(pairs, "src long, dst long").selectExpr("*", "current_timestamp() as created_at", "'web' as origin")
    follows.write.parquet(f"{tmp_path}/follows.parquet")
    row = follows_jobs.topology_profile_approx(spark, str(tmp_path)).first()
    assert (row.n_vertices, row.max_in, row.max_out, row.max_work, row.p99_in, row.p99_out) == (101, 100, 1, 100, 1, 1)


def test_generated_degrees(spark, tmp_path):
    specs = [
        (1, "hubs", "compute_skew", 0, 0, 2, 30, 20, None, 7, 100, 500),
        (2, "even", "uniform", 50, 500, 0, 0, 0, None, 7, 100, 500),
        (3, "bytes", "byte_skew", 50, 500, 1, 0, 0, 1000, 7, 100, 500),
    ]
    columns = (
        "spec_id long, name string, kind string, n_vertices long, noise_edges long, n_hubs long, hub_fan_in long, "
        "hub_fan_out long, heavy_key_bytes long, seed long, p_cells int, work_threshold long"
    )
    spark.createDataFrame(specs, columns).write.parquet(f"{tmp_path}/graph_specs.parquet")
    found = {tuple(r) for r in generator_jobs.gen_degree_check(spark, str(tmp_path)).collect()}
    assert found == {("hubs", 100, 30, 20, 600, 2, 1200), ("even", 500, 10, 10, 100, 0, 0)}
