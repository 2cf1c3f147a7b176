"""Chains of several hops, sampled paths and streamed chains on small graphs."""

import random
from collections import Counter

import pytest

from degreegrid.operators import path_sample as P
from degreegrid.operators.chains import chain_counts
from tests.helpers import brute_paths, edges_df


def random_pairs(seed, n=60, ids=9):
    rng = random.Random(seed)
    return [(rng.randrange(ids), rng.choice([0, None, *range(ids)])) for _ in range(n)]


@pytest.mark.parametrize("hops", [1, 2, 3, 4])
def test_chains_over_different_relations(spark, hops):
    relations = [random_pairs(seed) for seed in range(hops)]
    paths = Counter((a, b) for a, b in relations[0])
    for relation in relations[1:]:
        longer = Counter()
        for (start, end), n in paths.items():
            for a, b in relation:
                longer[start, b] += n * (end is not None and a == end)
        paths = longer
    want = Counter()
    for (start, _), n in paths.items():
        want[start] += n
    got = {r.id: int(r.paths) for r in chain_counts([edges_df(spark, r) for r in relations]).collect()}
    assert got == {k: n for k, n in want.items() if n}


def test_every_path_is_drawn_equally_often(spark):
    pairs = [(1, 2), (1, 2), (3, 2), (2, 4), (2, None), (2, 2), (5, 1), (9, 8)] + [(i, 50) for i in range(60, 90)] + [(50, 7)]
    want = brute_paths(pairs)
    n = 20_000
    rows = P.sample_paths(edges_df(spark, pairs), n, seed=4).collect()
    assert sorted(r.draw for r in rows) == list(range(1, n + 1))
    got = Counter((r.a, r.b, r.c) for r in rows)
    assert got.keys() == want.keys()
    for path, k in want.items():
        p = k / want.total()
        assert abs(got[path] / n - p) < 5 * (p * (1 - p) / n) ** 0.5, path
    assert P.sample_paths(edges_df(spark, [(1, 2)]), 10).count() == 0
