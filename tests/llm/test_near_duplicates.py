import random
from itertools import combinations

import pytest

import degreegrid.llm.near_duplicates as nd

SCHEMA = "doc_id long, text string"


def _sets(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute(rows):
    """Smallest id reachable over links of at least 75 % shared shingles, by comparing all pairs."""
    group = {i: i for i, _ in rows}
    sets = {i: _sets(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if (group[a], group[b]) != (low, low):
                group[a] = group[b] = low
                changed = True
    return group


def _corpus():
    rng = random.Random(9)
    rows = []
    for _ in range(25):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 8)):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(5000)}"
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    return rows


@pytest.mark.parametrize("leaf", [nd.LEAF, 4])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(nd, "LEAF", leaf)
    rows = _corpus()
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == _brute(rows)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(_sets(t)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = [(5, "A b\tC"), (3, "a B c"), (9, None), (8, ""), (7, " \n"), (None, "a b c"), (2, long), (1, long + " end"), (5, "A b\tC")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", component_id string, set_id int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(df).collect())
    assert got == [
        (0, 1, 3, False), (1, 59_997, 1, True), (2, 59_996, 1, False), (3, 1, 3, True), (5, 1, 3, False), (5, 1, 3, False),
        (7, 0, 7, True), (8, 0, 8, True), (9, 0, 9, True),
    ]
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
