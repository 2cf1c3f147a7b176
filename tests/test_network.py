"""Influence, clustering and circles held against direct solutions of small graphs."""

import itertools
import random

import numpy as np
import pytest

from degreegrid.operators import circles as C
from degreegrid.operators.triangles import clustering
from tests.helpers import edges_df


def exact_influence(pairs):
    ids = sorted({x for p in pairs for x in p if x is not None})
    links = {(a, b) for a, b in pairs if a is not None and b is not None and a != b}
    n, at = len(ids), {v: i for i, v in enumerate(ids)}
    passed = np.full((n, n), 1 / n)
    for a in ids:
        out = [b for x, b in links if x == a]
        if out:
            passed[:, at[a]] = 0
            for b in out:
                passed[at[b], at[a]] = 1 / len(out)
    score = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {v: (sum(b == v for _, b in links), score[at[v]]) for v in ids}


def graph(kind):
    rng = random.Random(kind)
    if kind == "chain":
        return [(i, i + 1) for i in range(60)]
    if kind == "ring":
        return [(i, (i + 1) % 40) for i in range(40)] + [(100, 3)]
    if kind == "lost":
        return [(1, None), (2, 2)]
    pairs = [(rng.randrange(80), rng.choice([0, 1, rng.randrange(80)])) for _ in range(300)]
    return pairs + pairs[:40] + [(0, i) for i in range(1, 70)] + [(5, 5), (200, None), (201, 201)]


def test_clustering_equals_all_triples(spark):
    pairs = graph("hubs")
    links = {frozenset(p) for p in pairs if None not in p and p[0] != p[1]}
    near = {v: {w for l in links for w in l if v in l and w != v} for v in set().union(*links)}
    want = {}
    for v, others in near.items():
        n = sum(frozenset(p) in links for p in itertools.combinations(others, 2))
        k = len(others)
        want[v] = (k, n, n * 2 / (k * (k - 1)) if k > 1 else None)
    assert {r.id: tuple(r)[1:] for r in clustering(edges_df(spark, pairs)).collect()} == want


def test_circles_follow_long_chains_and_cycles(spark):
    pairs = [(i, i + 1) for i in range(50)] + [(50, 0), (3, 3), (0, 1), (0, 7), (6, 7), (None, 4), (9, None), (77, 0)]
    got = {r.id: (r.hops, r.vouchers) for r in C.circles(edges_df(spark, pairs), 0).collect()}
    want = {i: i if i < 7 else i - 6 for i in range(1, 51)}
    assert got == {i: (h, 1) for i, h in want.items()}
    two_ways = edges_df(spark, [(0, 1), (0, 2), (1, 3), (2, 3), (3, 1)])
    assert {tuple(r) for r in C.circles(two_ways, 0).collect()} == {(1, 1, 1), (2, 1, 1), (3, 2, 2)}
    assert C.circles(two_ways, 99).count() == 0
