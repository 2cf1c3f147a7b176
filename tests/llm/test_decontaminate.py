from degreegrid.llm.decontaminate import benchmark_matches

ITEM = "A train leaves Leeds at 40 km per hour and Anna waits 40 minutes before the second train follows it."
ITEMS = [(1, ITEM), (2, "Name the capital city of the largest island"), (3, "Too short"), (4, None), (5, "")]


def _found(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = benchmark_matches(docs, items).collect()
    return {r.doc_id: [(m.item_id, m.changed) for m in r.benchmark_items] for r in rows}


def test_exact_partial_and_changed_questions(spark):
    around = "Some words that come first. {} And some that follow."
    changed = ITEM.replace("Leeds", "Paris").replace("40", "75").replace("Anna", "Omar")
    mixed = ITEM.replace("40 km", "75 km").replace("Anna", "Omar")
    texts = [
        around.format(ITEM), around.format(changed), around.format(mixed), around.format(" ".join(ITEM.split()[3:])),
        around.format(""), around.format("name the capital city of the largest island"), None, "", "Too short",
    ]
    got = _found(spark, texts)
    assert got[0] == [(1, 0)] and got[1] == [(1, 3)] and got[3] == [(1, 0)] and got[5] == [(2, 0)]
    assert got[2] == []
    assert all(got[i] == [] for i in (4, 6, 7, 8))


def test_long_text_and_empty_benchmark(spark):
    long = "filler words " * 100_000 + ITEM
    assert _found(spark, [long])[0] == [(1, 0)]
    docs = spark.createDataFrame([(1, ITEM, "x")], "doc_id long, text string, item_id string")
    none = benchmark_matches(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.first().benchmark_items == []
