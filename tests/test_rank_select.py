import math
import random

from pyspark.sql import types as T

from degreegrid.operators.rank_select import value_at_quantile, value_at_rank

_SCHEMA = T.StructType([T.StructField("x", T.LongType())])


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], _SCHEMA).repartition(5)


def _values(seed):
    rnd = random.Random(seed)
    pool = [-(2**63), 2**63 - 1, -1, 0, 1, 2**40, -(2**40), 65535, 65536, 2**32 - 1]
    vals = [rnd.choice(pool) if rnd.random() < 0.3 else rnd.randint(-(2**62), 2**62) for _ in range(300)]
    vals += [7] * 40 + [None] * 25
    return vals


def test_every_rank_matches_a_sort(spark):
    for seed in (1, 2):
        vals = _values(seed)
        df = _frame(spark, vals)
        ordered = sorted(v for v in vals if v is not None)
        for rank in (1, 2, 17, 150, 299, len(ordered) - 1, len(ordered)):
            got = value_at_rank(df, "x", rank)
            want = ordered[rank - 1]
            assert got.value == want
            assert got.below == sum(1 for v in ordered if v < want)
            assert got.equal == ordered.count(want)
            top = value_at_rank(df, "x", rank, descending=True)
            assert top.value == ordered[len(ordered) - rank]
        assert value_at_rank(df, "x", 0) is None
        assert value_at_rank(df, "x", len(ordered) + 1) is None


def test_small_ranges_and_constants(spark):
    assert value_at_rank(_frame(spark, [5, 5, 5, None]), "x", 2).value == 5
    assert value_at_rank(_frame(spark, [None, None]), "x", 1) is None
    got = value_at_rank(_frame(spark, [3, 4, 4, 3, 4]), "x", 3)
    assert (got.value, got.below, got.equal) == (4, 2, 3)


def test_quantile_is_the_ceiling_rank(spark):
    rnd = random.Random(5)
    vals = [rnd.randint(0, 10_000) for _ in range(1001)] + [10_000_000_000] * 3
    df = _frame(spark, vals)
    ordered = sorted(vals)
    for q in (0.0, 0.5, 0.95, 0.99, 1.0):
        want = ordered[min(len(ordered), max(1, math.ceil(q * len(ordered)))) - 1]
        assert value_at_quantile(df, "x", q).value == want
    assert value_at_quantile(_frame(spark, [None]), "x", 0.5) is None
