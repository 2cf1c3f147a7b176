from collections import Counter

import numpy as np

from degreegrid.llm.mixture import fit_weights, mix_sources

CELLS = "source string, lang string, topic string, tokens long"


def test_weights_equal_a_plain_loop(spark):
    rng = np.random.default_rng(1)
    table = rng.integers(50, 5000, (4, 3, 2)).astype(float)
    rows = [(f"s{i}", f"l{j}", f"t{k}", int(table[i, j, k])) for i in range(4) for j in range(3) for k in range(2)]
    goals = []
    for axis in range(3):
        share = table.sum(axis=tuple(a for a in range(3) if a != axis)) ** 0.7
        goals.append(share / share.sum() * table.sum())
    fitted = table.copy()
    for _ in range(200):
        for axis, goal in enumerate(goals):
            now = fitted.sum(axis=tuple(a for a in range(3) if a != axis))
            fitted *= (goal / now).reshape([-1 if a == axis else 1 for a in range(3)])
    got = fit_weights(spark.createDataFrame(rows, CELLS)).collect()
    for r in got:
        i, j, k = (int(x[1:]) for x in (r.source, r.lang, r.topic))
        assert abs(r.weight - fitted[i, j, k] / table[i, j, k]) < 0.01


def test_named_targets_are_met(spark):
    docs = spark.createDataFrame(
        [(i, "x" * 400, "web" if i % 10 else "books", "en", "a") for i in range(4000)],
        "doc_id long, text string, source string, lang string, topic string",
    )
    targets = spark.createDataFrame([("source", "books", 0.5)], "margin string, value string, share double")
    seen = Counter()
    for r in mix_sources(docs, targets=targets).collect():
        seen[r.source] += r.copies
    assert abs(seen["books"] / sum(seen.values()) - 0.5) < 0.03
    assert abs(sum(seen.values()) - 4000) < 200


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, lang string, weight string"
    rows = [(None, None, None, None, "w"), (1, "", "a", None, "w"), (1, "", "a", None, "w"), (2, "y" * 500_000, "a", "en", "w")]
    got = mix_sources(spark.createDataFrame(rows, schema), flatten=1.0).collect()
    assert len(got) == 4 and all(abs(r.weight - 1) < 0.01 for r in got)
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
