from pyspark.sql import types as T

from degreegrid.operators.lookup import SizedLookup

_TABLE = T.StructType([T.StructField("id", T.LongType()), T.StructField("w", T.LongType()), T.StructField("v", T.StringType())])
_BIG = T.StructType([T.StructField("k", T.LongType()), T.StructField("x", T.LongType())])


def _table(spark):
    # weights: one heavy key, four tied at 50, the rest light, one without a weight
    rows = [(1, 1000, "a"), (2, 50, "b"), (3, 50, "c"), (4, 50, "d"), (5, 50, "e")]
    rows += [(10 + i, i, f"l{i}") for i in range(20)] + [(99, None, "n")]
    return spark.createDataFrame(rows, _TABLE)


def _big(spark):
    rows = [(k, i) for i, k in enumerate([1] * 30 + [2, 3, 4, 5] * 3 + list(range(10, 30)) + [99, 500, None])]
    return spark.createDataFrame(rows, _BIG)


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_split_respects_budget_and_covers_the_table(spark):
    table = _table(spark)
    for budget, hot_ids in ((3, [1]), (5, [1, 2, 3, 4, 5]), (1, [1]), (6, [1, 2, 3, 4, 5, 29])):
        lk = SizedLookup.build(table, key="id", weight="w", max_broadcast_rows=budget)
        hot = _ids(lk.hot)
        cold = _ids(lk.cold)
        assert len(hot) <= budget
        assert hot == sorted(hot_ids)
        assert not set(hot) & set(cold)
        assert sorted(hot + cold) == _ids(table)


def test_joins_through_the_split_equal_plain_joins(spark):
    table, big = _table(spark), _big(spark)
    want_inner = sorted((r.k, r.x, r.v) for r in big.join(table, big.k == table.id).collect())
    want_left = sorted(((r.k, r.x, r.v) for r in big.join(table, big.k == table.id, "left").collect()), key=repr)
    want_anti = sorted(r.x for r in big.join(table, big.k == table.id, "left_anti").collect())
    for budget in (1, 3, 5, 100):
        lk = SizedLookup.build(table, key="id", weight="w", max_broadcast_rows=budget)
        assert sorted((r.k, r.x, r.v) for r in lk.inner(big, "k").collect()) == want_inner
        assert sorted(((r.k, r.x, r.v) for r in lk.left(big, "k").collect()), key=repr) == want_left
        assert sorted(r.x for r in lk.anti(big, "k").collect()) == want_anti
