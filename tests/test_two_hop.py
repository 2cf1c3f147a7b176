import random

import pytest
from pyspark.sql import functions as F

from degreegrid.operators import two_hop as T
from degreegrid.operators.grid import adaptive_hub_grid, adaptive_lookup, cell_work, grid_lookup, hub_grid, salt_in, salt_out
from degreegrid.operators.hubs import threshold_hubs
from degreegrid.operators.profile import degree_profile
from degreegrid.plans import follows_jobs
from tests.helpers import bag, brute_paths, edges_df


def _random_pairs(seed, n=400, hubs=(7, 8)):
    rnd = random.Random(seed)
    pairs = []
    for _ in range(n):
        a = rnd.choice(list(hubs) + list(range(40)))
        b = rnd.choice(list(hubs) * 3 + list(range(40)) + [None])
        pairs.append((a, b))
    # odd rows: repeated rows, self-loops, null targets, a 64-bit id with an extreme hash
    pairs += [(1, 2), (1, 2), (2, 2), (2, 2), (3, None), (1957873941, 7), (7, 1957873941), (-5, 7), (7, -5)]
    return pairs


@pytest.mark.parametrize("theta", [0, 50, 10**12])
@pytest.mark.parametrize("max_rows", [None, 1])
def test_every_plan_returns_the_plain_bag(spark, theta, max_rows):
    pairs = _random_pairs(theta % 97 + (max_rows or 0))
    e = edges_df(spark, pairs)
    want = brute_paths(pairs)
    prof = degree_profile(e)
    lookup = grid_lookup(hub_grid(threshold_hubs(prof, theta), 9), max_broadcast_rows=max_rows)
    lookup_1d = grid_lookup(hub_grid(threshold_hubs(prof, theta), 9, "salt1d"), max_broadcast_rows=max_rows)
    assert bag(T.plain_paths(e), ["a", "b", "c"]) == want
    assert bag(T.unified_paths(e, lookup), ["a", "b", "c"]) == want
    assert bag(T.branch_paths(e, lookup), ["a", "b", "c"]) == want
    assert bag(T.unified_paths(e, lookup_1d), ["a", "b", "c"]) == want
    total = sum(want.values())
    counts = {r.plan: r.path_count for r in T.plan_counts(e, lookup, lookup_1d).collect()}
    assert counts == {"plain": total, "branch": total, "unified": total, "salt1d": total}
    adaptive = grid_lookup(adaptive_hub_grid(threshold_hubs(prof, theta), 7, 30), max_broadcast_rows=max_rows)
    counts = {r.plan: r.path_count for r in T.plan_counts(e, lookup, lookup_1d, lookup_adaptive=adaptive).collect()}
    assert counts == {"plain": total, "branch": total, "unified": total, "salt1d": total, "adaptive": total}
    assert T.algebraic_count(prof).first().path_count == total


def test_branch_split_matches_hub_membership(spark):
    pairs = _random_pairs(3)
    e = edges_df(spark, pairs)
    prof = degree_profile(e)
    lookup = grid_lookup(hub_grid(threshold_hubs(prof, 50), 9))
    hub_ids = {r.id for r in threshold_hubs(prof, 50).collect()}
    row = T.branch_count(e, lookup).first()
    want = brute_paths(pairs)
    assert row.hub_paths == sum(n for (a, b, c), n in want.items() if b in hub_ids)
    assert row.path_count == row.hub_paths + row.nonhub_paths
    assert bag(T.hub_paths(e, lookup), ["a", "b", "c"]) + bag(T.nonhub_paths(e, lookup), ["a", "b", "c"]) == want


@pytest.mark.parametrize(
    "pairs,count",
    [
        ([(1, 2), (1, 2), (2, 3), (2, 3), (2, 3)], 6),
        ([(1, 1)], 1),
        ([(None, 1), (1, 2), (1, None), (None, None)], 2),
        ([], 0),
    ],
)
def test_count_goldens(spark, pairs, count):
    e = edges_df(spark, pairs)
    prof = degree_profile(e)
    lookup = grid_lookup(hub_grid(threshold_hubs(prof, 0), 4))
    assert T.count_paths(T.plain_paths(e)).first().path_count == count
    assert T.count_paths(T.unified_paths(e, lookup)).first().path_count == count
    assert T.branch_count(e, lookup).first().path_count == count
    assert T.algebraic_count(prof).first().path_count == count


def test_salt1d_shipped_rows(spark):
    pairs = [(i, 0) for i in range(1, 11)] + [(0, 100 + j) for j in range(5)] + [(50, 51), (3, None)]
    e = edges_df(spark, pairs)
    prof = degree_profile(e)
    lookup = grid_lookup(hub_grid(threshold_hubs(prof, 10), 4, "salt1d"))
    row = T.salt1d_count(e, lookup).first()
    assert row.path_count == 50
    # in side: every row once; out side: hub 0's five out-edges four times, every other row once
    assert row.shipped_rows == len(pairs) + 5 * 4 + (len(pairs) - 5)


def test_salting_laws_and_cell_work(spark):
    pairs = [(i, 0) for i in range(1, 61)] + [(0, 1000 + j) for j in range(40)] + [(0, None), (5, 6)]
    e = edges_df(spark, pairs)
    prof = degree_profile(e)
    grid = hub_grid(threshold_hubs(prof, 100), 12)
    g = grid.first()
    lookup = grid_lookup(grid)
    sin = salt_in(e, lookup)
    sout = salt_out(e, lookup)
    assert sin.count() == g.in_deg * g.s
    assert sout.count() == g.out_deg * g.r
    assert sin.where((F.col("r_coord") < 0) | (F.col("r_coord") >= g.r) | (F.col("s_coord") >= g.s)).count() == 0
    assert sout.where(F.col("s_coord").isNull()).count() == 0
    per_src = sin.groupBy("src").agg(F.countDistinct("r_coord").alias("k"), F.countDistinct("s_coord").alias("m"))
    assert per_src.where((F.col("k") != 1) | (F.col("m") != g.s)).count() == 0
    cw = cell_work(e, lookup).first()
    assert cw.work_total == g.in_deg * g.out_deg
    assert 1 <= cw.cells <= g.r * g.s
    assert cw.max_cell_work * g.r * g.s >= cw.work_total


def test_unified_plan_is_one_join_with_broadcast_lookup(spark):
    pairs = [(i, 0) for i in range(1, 30)] + [(0, j) for j in range(100, 130)]
    e = edges_df(spark, pairs)
    lookup = grid_lookup(hub_grid(threshold_hubs(degree_profile(e), 10), 16))
    plan = T.count_paths(T.unified_paths(e, lookup))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin") <= 1


def test_id_with_the_smallest_hash_keeps_its_paths(spark):
    """This id hashes to the smallest 64-bit value, whose absolute value overflows."""
    low = -4360964622915849820
    pairs = [(low, 1), (1, low), (low, low), (2, low), (low, 3)]
    edges = edges_df(spark, pairs)
    lookup = adaptive_lookup(degree_profile(edges), 1)
    assert bag(T.unified_paths(edges, lookup), ["a", "b", "c"]) == brute_paths(pairs)


def test_partitions_grow_with_the_cells_within_bounds(spark):
    from degreegrid.operators.two_hop import MOST_PARTITIONS, cell_partitions

    session = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def partitions(hubs):
        grid = spark.range(hubs).selectExpr("id", "1L as in_deg", "1L as out_deg", "10 as r", "10 as s")
        return cell_partitions(grid_lookup(grid, max_broadcast_rows=3))

    assert partitions(0) == session
    assert partitions(2) == 25
    assert partitions(4) == 50
    assert partitions(1000) == MOST_PARTITIONS * session


# What each job returns for a hub with 2,000 edges in and 2,000 out.
COUNTS = {
    "two_hop_plan_compare": {(plan, 4_000_000) for plan in ("plain", "branch", "unified", "salt1d", "adaptive")},
    "two_hop_count_branch": {(4_000_000, 4_000_000, 0)},
    "two_hop_count_salt1d": {(4_000_000, 4000 + 2000 + 200_000)},
    "two_hop_count_plain": {(4_000_000,)},
    "two_hop_count_adaptive": {(4_000_000,)},
    "two_hop_count_unified": {(4_000_000,)},
}


@pytest.mark.parametrize("job", COUNTS)
def test_counting_joins_no_more_rows_than_edges(spark, tmp_path, monkeypatch, job):
    edges = spark.range(2000).selectExpr("id + 1 as src", "0L as dst").unionAll(spark.range(2000).selectExpr("0L", "id + 5000"))
    edges.selectExpr("*", "current_timestamp() as created_at", "'web' as origin").write.parquet(f"{tmp_path}/follows.parquet")
    joined, number = [], T._number
    monkeypatch.setattr(T, "_number", lambda rows, *where: joined.append(rows) or number(rows, *where))
    assert {tuple(r) for r in getattr(follows_jobs, job)(spark, str(tmp_path)).collect()} == COUNTS[job]
    assert all(rows.count() <= 4000 for rows in joined) and joined
