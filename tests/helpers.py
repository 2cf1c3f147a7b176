from collections import Counter


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def brute_paths(pairs):
    """Every ordered pair of rows (e1, e2) with e1.dst = e2.src non-null, as (a, b, c)."""
    out = Counter()
    for a, b in pairs:
        if b is None:
            continue
        for b2, c in pairs:
            if b2 == b:
                out[(a, b, c)] += 1
    return out
