import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from degreegrid.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, windows string"


def brute(rows, every):
    """The same answer from all inner products."""
    best = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        best[vec_id] = min(best.get(vec_id, (label, whole)), (label, whole))
    out = set()
    for a in (i for i in best if i % every == 0):
        score = {i: sum(x * y for x, y in zip(best[a][1], v)) for i, (_, v) in best.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        own = [i for i in order if best[i][0] == best[a][0] and i != a][:5]
        other = [i for i in order if best[i][0] != best[a][0]]
        for p in own:
            inside = [n for n in other if 30 * score[p] <= 100 * score[n] <= 90 * score[p]][:10]
            out |= {(a, p, r, n, score[p], score[n]) for r, n in enumerate(inside, 1)}
    return out


def answer(spark, rows, every):
    table = spark.createDataFrame(rows, SCHEMA)
    return [tuple(r) for r in H.mine_hard_negatives(table, F.col("vec_id") % every == 0).collect()]


@pytest.mark.parametrize("block,batch", [(16_384, 16_384), (70, 9)])
def test_equals_all_inner_products(spark, monkeypatch, block, batch):
    monkeypatch.setattr(H, "BLOCK_ROWS", block)
    monkeypatch.setattr(H, "BATCH_ANCHORS", batch)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] * 0.2 + rng.normal(size=20) * 0.2).tolist(), int(rng.integers(0, 4)), "x") for i in range(300)]
    # Ties: many equal vectors, under different labels.
    rows += [(1000 + i, rows[0][1], i % 3, "x") for i in range(60)]
    # Rows that take no part, a repeated row, a short vector and an id with two vectors.
    rows += [(2000, None, 1, "x"), (2010, [0.1, None], 1, "x"), (2020, [float("nan")] * 20, 1, "x"), (None, [0.1] * 20, 1, "x")]
    rows += [(2030, [float("inf")] * 20, 1, "x"), (2040, [0.1] * 20, None, "x"), rows[7], (2050, [0.5, 0.25], 2, None), (2050, [0.5], 2, None)]
    got = answer(spark, rows, 10)
    assert len(got) == len(set(got))
    assert set(got) == brute(rows, 10)


def test_empty_table_and_lone_anchor(spark):
    assert answer(spark, [], 10) == []
    assert answer(spark, [(0, [1.0, 2.0], 1, "x")], 10) == []


def test_too_large_components_are_refused(spark):
    with pytest.raises(ValueError):
        answer(spark, [(0, [1e12], 1, "x"), (1, [1e12], 1, "x")], 10)
