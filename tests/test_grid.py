import random

import pytest
from pyspark.sql import functions as F

from degreegrid.functions.grid import balanced_grid, rounded_grid
from degreegrid.operators.grid import grid_cost, grid_policy_compare, replication_overhead

# Published (in_deg, out_deg) -> (r, s) for P = 100 under the balanced policy.
PUBLISHED = [
    (13733, 6785, 14, 7),
    (8215, 8763, 9, 10),
    (7613, 7564, 10, 9),
    (4855, 3878, 11, 8),
    (2235, 4535, 7, 14),
    (898, 6661, 3, 27),
    (2910, 1757, 12, 7),
    (1889, 2315, 9, 11),
]


def _shape(spark, rows, fn, cells=100):
    df = spark.createDataFrame(rows, "in_deg bigint, out_deg bigint")
    r, s = fn(F.col("in_deg"), F.col("out_deg"), cells)
    return [(x["in_deg"], x["out_deg"], x["r"], x["s"]) for x in df.select("*", r.alias("r"), s.alias("s")).collect()]


def test_balanced_grid_goldens(spark):
    got = _shape(spark, [(i, o) for i, o, _, _ in PUBLISHED], balanced_grid)
    assert got == PUBLISHED


@pytest.mark.parametrize(
    "i,o,want",
    [(10000, 100, (100, 1)), (1, 1000001, (1, 100)), (10, 200000, (1, 100)), (0, 0, (1, 1)), (5, 0, (22, 1))],
)
def test_balanced_grid_caps(spark, i, o, want):
    (_, _, r, s), = _shape(spark, [(i, o)], balanced_grid)
    assert (r, s) == want


def test_balanced_grid_never_exceeds_budget(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([0, 1, rnd.randint(0, 10**7)]), rnd.choice([0, 1, rnd.randint(0, 10**7)])) for _ in range(4000)]
    for cells in (1, 7, 100, 1000):
        df = spark.createDataFrame(rows, "in_deg bigint, out_deg bigint")
        r, s = balanced_grid(F.col("in_deg"), F.col("out_deg"), cells)
        bad = df.select(r.alias("r"), s.alias("s")).where((F.col("r") < 1) | (F.col("s") < 1) | (F.col("r") * F.col("s") > cells))
        assert bad.count() == 0


def test_rounded_grid_goldens(spark):
    got = _shape(spark, [(13733, 6785), (8215, 8763), (898, 6661)], rounded_grid)
    assert [(r, s) for _, _, r, s in got] == [(14, 7), (10, 10), (4, 27)]


def test_grid_cost_and_compare(spark):
    hubs = spark.createDataFrame([(1, 13733, 6785, 13733 * 6785)], "id bigint, in_deg bigint, out_deg bigint, work bigint")
    r, s = balanced_grid(F.col("in_deg"), F.col("out_deg"), 100)
    cost = grid_cost(hubs.select("*", r.alias("r"), s.alias("s")), 100).first()
    assert (cost.r, cost.s) == (14, 7)
    assert cost.cost_none == 13733 + 6785
    assert cost.cost_1d == 13733 + 100 * 6785
    assert cost.cost_2d == 13733 * 7 + 6785 * 14
    cmp = grid_policy_compare(hubs, 100).first()
    assert (cmp.r_bal, cmp.s_bal, cmp.r_round, cmp.s_round, cmp.r_1d, cmp.s_1d) == (14, 7, 14, 7, 100, 1)
    assert cmp.cells_bal == 98 and not cmp.over_cap


def test_replication_overhead_of_published_hubs(spark):
    rows = [(k, i, o, i * o) for k, (i, o, _, _) in enumerate(PUBLISHED)]
    rows.append((99, 1, 1, 1))
    profile = spark.createDataFrame(rows, "id bigint, in_deg bigint, out_deg bigint, work bigint")
    out = replication_overhead(profile, 1_000_000, 100).first()
    assert out.hubs == 8
    assert out.extra_rows == 683519
    assert out.hub_work == sum(i * o for i, o, _, _ in PUBLISHED)
    assert out.total_work == out.hub_work + 1


def test_adaptive_cells_follow_work_within_bounds(spark):
    from degreegrid.operators.grid import adaptive_hub_grid

    rows = [(1, 10, 10, 100), (2, 1000, 1000, 10**6), (3, 3, 4, 12), (4, 10**6, 10**6, 10**12), (5, 1, 0, 0)]
    hubs = spark.createDataFrame(rows, "id bigint, in_deg bigint, out_deg bigint, work bigint")
    got = {r["id"]: r for r in adaptive_hub_grid(hubs, target_cell_work=50, max_cells=1000).collect()}
    assert [got[i]["cells"] for i in (1, 2, 3, 4, 5)] == [2, 1000, 1, 1000, 1]
    for r in got.values():
        assert 1 <= r["r"] and 1 <= r["s"] and r["r"] * r["s"] <= r["cells"]
    assert (got[2]["r"], got[2]["s"]) == (31, 31)
    assert got[3]["mean_cell_work"] == 12


def test_adaptive_grid_never_exceeds_its_row_budget(spark):
    from degreegrid.functions.grid import adaptive_cells, adaptive_grid

    rnd = random.Random(11)
    rows = [(rnd.choice([0, 1, rnd.randint(0, 10**6)]), rnd.choice([0, 1, rnd.randint(0, 10**6)])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "in_deg bigint, out_deg bigint").withColumn("work", F.col("in_deg") * F.col("out_deg"))
    for target, cap in ((1, 7), (1000, 500), (10**6, 10**4)):
        r, s = adaptive_grid(F.col("in_deg"), F.col("out_deg"), F.col("work"), target, cap)
        p = adaptive_cells(F.col("work"), target, cap)
        bad = df.select(r.alias("r"), s.alias("s"), p.alias("p")).where(
            (F.col("r") < 1) | (F.col("s") < 1) | (F.col("r") * F.col("s") > F.col("p")) | (F.col("p") > cap)
        )
        assert bad.count() == 0


def test_adaptive_grid_paths_equal_brute_force(spark):
    from degreegrid.operators import two_hop as T
    from degreegrid.operators.grid import adaptive_hub_grid, grid_lookup
    from degreegrid.operators.hubs import threshold_hubs
    from degreegrid.operators.profile import degree_profile
    from tests.helpers import bag, brute_paths, edges_df

    rnd = random.Random(5)
    pairs = [(rnd.choice([7, 8] + list(range(30))), rnd.choice([7, 7, 8, 8, None] + list(range(30)))) for _ in range(300)]
    # odd rows: repeated rows, self-loops on a hub, a null target and a negative id
    pairs += [(7, 7), (7, 7), (8, 7), (3, None), (-4, 8), (8, -4), (1, 2), (1, 2)]
    e = edges_df(spark, pairs)
    want = brute_paths(pairs)
    for target, cap, max_rows in ((5, 40, None), (1, 10**4, None), (20, 16, 1)):
        grid = adaptive_hub_grid(threshold_hubs(degree_profile(e), 20), target, cap)
        assert grid.where(F.col("r") * F.col("s") > 1).count() > 0
        lookup = grid_lookup(grid, max_broadcast_rows=max_rows)
        assert bag(T.unified_paths(e, lookup), ["a", "b", "c"]) == want
        assert bag(T.branch_paths(e, lookup), ["a", "b", "c"]) == want


def test_cell_work_stays_near_the_target_for_any_hub(spark):
    from degreegrid.operators.grid import adaptive_hub_grid

    rows = [(1, 10**7, 10**7, 10**14), (2, 3, 10**12, 3 * 10**12)]
    hubs = spark.createDataFrame(rows, "id bigint, in_deg bigint, out_deg bigint, work bigint")
    got = {r["id"]: r for r in adaptive_hub_grid(hubs, target_cell_work=10**6).collect()}
    assert 10**6 <= got[1]["mean_cell_work"] <= 1.1 * 10**6
    assert got[2]["r"] <= 3
