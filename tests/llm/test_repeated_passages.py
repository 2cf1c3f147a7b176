"""Repeated passages held against a count of all windows; the texts are made up for the test."""

import random
from collections import Counter

import pytest

from degreegrid.llm import repeated_passages as P

SCHEMA = "doc_id long, text string, ranges string, row_id int"


def brute(rows):
    windows = Counter()
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for _, words in split:
        windows.update(tuple(words[p : p + 35]) for p in range(len(words) - 34))
    out = Counter()
    for i, words in split:
        gone = set()
        for p in range(len(words) - 34):
            if windows[tuple(words[p : p + 35])] > 1:
                gone.update(range(p, p + 35))
        out[i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)] += 1
    return out


def answer(spark, rows):
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)
    return Counter(tuple(r) for r in P.remove_repeated_passages(table).collect())


def corpus():
    rng = random.Random(8)
    fresh = lambda n, vocabulary=3000: [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
    passages = [fresh(n) for n in (34, 35, 36, 50, 90, 200)]
    rows = []
    for i in range(150):
        words = fresh(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a, b = sorted((rng.randrange(len(p) + 1), rng.randrange(len(p) + 1))) if rng.random() < 0.5 else (0, len(p))
            words += p[a:b] + fresh(rng.randint(0, 40))
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(1000 + i, " ".join(fresh(60, 2))) for i in range(30)]
    rows += [(2000 + i, rows[3][1]) for i in range(20)] + [rows[5], rows[5], (None, rows[9][1]), (None, None), (3000, "")]
    rows += [(3001, "ha " * 300), (3002, "ha " * 34), (3003, "é x y " * 36), (3004, " ".join(fresh(20_000)))]
    return rows


@pytest.mark.parametrize("crowded,broadcast", [(50_000, 250_000), (3, 5)])
def test_equals_a_count_of_all_windows(spark, monkeypatch, crowded, broadcast):
    monkeypatch.setattr(P, "CROWDED", crowded)
    monkeypatch.setattr(P, "BROADCAST_KEYS", broadcast)
    rows = corpus()
    assert answer(spark, rows) == brute(rows)


def test_empty_table_and_short_texts(spark):
    assert answer(spark, []) == Counter()
    assert answer(spark, [(1, "a b"), (2, "a b")]) == Counter({(1, "a b", 2, 0): 1, (2, "a b", 2, 0): 1})
