import math
import random
from collections import Counter

from degreegrid.operators.hubs import hub_path_share, quantile_hubs, threshold_hubs, top_hubs, work_quantile
from degreegrid.operators.profile import degree_histogram, degree_profile, in_degree, out_degree, topology_summary
from tests.helpers import edges_df


def _pairs(seed=11):
    rnd = random.Random(seed)
    pairs = [(rnd.randint(0, 30), rnd.choice([None] + list(range(30)) + [5] * 20)) for _ in range(500)]
    return pairs + [(4, 4), (4, 4), (2**40, 5), (5, 2**40)]


def _brute(pairs):
    ins, outs = Counter(), Counter()
    for s, d in pairs:
        if s is not None:
            outs[s] += 1
        if d is not None:
            ins[d] += 1
    ids = set(ins) | set(outs)
    return {v: (ins[v], outs[v], ins[v] * outs[v]) for v in ids}


def test_degree_profile_matches_brute_force(spark):
    pairs = _pairs()
    prof = degree_profile(edges_df(spark, pairs))
    got = {r.id: (r.in_deg, r.out_deg, r.work) for r in prof.collect()}
    assert got == _brute(pairs)
    assert {r.id: r.out_deg for r in out_degree(edges_df(spark, pairs)).collect()} == {
        v: o for v, (_, o, _) in _brute(pairs).items() if o
    }
    assert {r.id: r.in_deg for r in in_degree(edges_df(spark, pairs)).collect()} == {
        v: i for v, (i, _, _) in _brute(pairs).items() if i
    }


def test_null_id_never_merges_into_vertex_zero(spark):
    prof = degree_profile(edges_df(spark, [(0, 1), (None, 1), (1, None)]))
    got = {r.id: (r.in_deg, r.out_deg) for r in prof.collect()}
    assert got == {0: (0, 1), 1: (2, 1)}


def test_topology_exact_percentile(spark):
    pairs = _pairs()
    b = _brute(pairs)
    row = topology_summary(degree_profile(edges_df(spark, pairs))).first()
    n = len(b)
    ins = sorted(v[0] for v in b.values())
    p99 = ins[math.ceil(0.99 * n) - 1]
    assert row.n_vertices == n
    assert row.p99_in == p99
    assert row.max_work == max(v[2] for v in b.values())
    assert abs(row.avg_in - sum(ins) / n) < 1e-9


def test_topology_of_empty_graph(spark):
    row = topology_summary(degree_profile(edges_df(spark, []))).first()
    assert row.n_vertices == 0 and row.max_in is None and row.p99_in is None


def test_histogram_laws(spark):
    pairs = _pairs()
    hist = degree_histogram(degree_profile(edges_df(spark, pairs))).collect()
    n = len(_brute(pairs))
    for side, edges in (("in", sum(1 for _, d in pairs if d is not None)), ("out", len(pairs))):
        rows = [r for r in hist if r.direction == side]
        assert sum(r.vertices for r in rows) == n
        assert sum(r.degree * r.vertices for r in rows) == edges


def test_hub_policies(spark):
    pairs = _pairs()
    b = _brute(pairs)
    prof = degree_profile(edges_df(spark, pairs))
    assert {r.id for r in threshold_hubs(prof, 100).collect()} == {v for v, t in b.items() if t[2] > 100}
    works = sorted(t[2] for t in b.values())
    wq = works[math.ceil(0.95 * len(works)) - 1]
    assert work_quantile(prof, 0.95) == wq
    assert {r.id for r in quantile_hubs(prof, 0.95).collect()} == {v for v, t in b.items() if t[2] >= wq and t[2] > 0}
    top = top_hubs(prof, 3, 100).collect()
    order = sorted(b.items(), key=lambda kv: (-kv[1][2], kv[0]))[:3]
    assert [(r.rank, r.id) for r in top] == [(i + 1, v) for i, (v, _) in enumerate(order)]


def test_quantile_hubs_when_quantile_is_zero(spark):
    prof = degree_profile(edges_df(spark, [(i, 100 + i) for i in range(50)] + [(1000, 1001), (1001, 1002)]))
    assert [r.id for r in quantile_hubs(prof, 0.5).collect()] == [1001]


def test_hub_path_share_is_monotone(spark):
    prof = degree_profile(edges_df(spark, _pairs()))
    rows = hub_path_share(prof, (0, 10, 100, 1000)).orderBy("theta").collect()
    assert [r.hubs for r in rows] == sorted((r.hubs for r in rows), reverse=True)
    assert all(r.total_work == rows[0].total_work for r in rows)
    assert rows[0].share == 1.0
