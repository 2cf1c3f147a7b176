"""Removal of passages that occur more than once in a corpus, by suffix trees over its words.

A window is 35 consecutive words. A word goes if one of the windows that cover it also
starts elsewhere. Suffixes are taken at words that the text itself chooses: of the
8-word prefixes inside a window the one with the smallest hash. Equal windows choose the
same one, so every repeated window shows as a deep inner node of the tree of the suffixes
that start there, together with the words in front of them.

* A prefix that occurs once has no inner node below it; its suffixes are left out.
* Where all words around a prefix occur twice, its windows repeat for certain. Only one
  suffix of each such kind enters a tree.
* The suffixes that are left are dealt to tasks in groups that fit into memory. Each
  task sorts its suffixes and reads the nodes from the lengths that neighbours share.
* Where too many of them share 8 words, the prefix grows to the whole window. Such a
  prefix is a deep node by itself if it occurs twice, so it is counted instead of gathered.

Exact copies of a text are found first; only one of them enters the trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.operators.lookup import SizedLookup
from degreegrid.runtime import scratch_path

WINDOW = 35
PREFIX = 8
# More suffixes than this under one prefix lengthen it; a group holds about as many.
CROWDED = 50_000
BROADCAST_KEYS = 1_000_000
WHOLE = 2**31 - 1

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Words as UTF-8; they end at ASCII white space only."""
    return text.encode("utf-8", "replace").split()


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def chosen_starts(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window the place of its chosen prefix, and the hashes of all prefixes.

    The places never decrease. Fewer words than a window choose nothing.
    """
    if len(h) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    rolled = h[: len(h) - PREFIX + 1].copy()
    for k in range(1, PREFIX):
        rolled = rolled * _MIX + h[k : len(h) - PREFIX + 1 + k]
    rolled = (rolled ^ (rolled >> np.uint64(31))) * _MIX
    inside = np.lib.stride_tricks.sliding_window_view(rolled, WINDOW - PREFIX + 1)
    return np.arange(len(inside)) + inside.argmin(axis=1), rolled


def _prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The chosen prefixes of every text that has a window.

    For each one: its hash, a hash of all words of the windows that chose it, the first of
    these windows, their number, and how far behind the first one's start the prefix lies.
    """
    for batch in batches:
        found = []
        for text in batch["text"]:
            h = hashed(words_of(text))
            starts, rolled = chosen_starts(h)
            first = np.flatnonzero(np.diff(starts, prepend=-1))
            windows = np.diff(first, append=len(starts))
            at = starts[first]
            around = [xxhash.xxh3_64_intdigest(h[a : a + n - 1 + WINDOW].tobytes()) for a, n in zip(first, windows)]
            found.append((rolled[at].view(np.int64), np.array(around, np.uint64).view(np.int64), first, windows, at - first))
        marked = batch[["row_key", "text_key"]].copy()
        for i, name in enumerate(("prefix", "around", "first", "windows", "before")):
            marked[name] = pd.Series([f[i] for f in found], batch.index, object)
        yield marked[[len(f[0]) > 0 for f in found]]


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For the listed prefixes of each text: the words of all windows that chose them."""
    for batch in batches:
        rows = []
        for key, text, places in zip(batch["row_key"], batch["text"], batch["places"]):
            h = hashed(words_of(text))
            for p in places:
                words = h[p["first"] : p["first"] + p["windows"] - 1 + WINDOW].tobytes()
                rows.append((p["prefix"], key, p["first"], p["before"], p["windows"], words))
        yield pd.DataFrame(rows, columns=["prefix", "row_key", "first", "before", "windows", "words"])


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For the listed prefixes of each text: every window that chose them, as a digest."""
    for batch in batches:
        rows = []
        for key, text, places in zip(batch["row_key"], batch["text"], batch["places"]):
            h = hashed(words_of(text))
            for p in places:
                for first in range(p["first"], p["first"] + p["windows"]):
                    rows.append((xxhash.xxh3_128_digest(h[first : first + WINDOW].tobytes()), key, first))
        yield pd.DataFrame(rows, columns=["window", "row_key", "first"])


def repeats(group: pd.DataFrame) -> pd.DataFrame:
    """Ranges of words that the deep inner nodes of a group's suffix trees cover, one per suffix at most.

    Suffixes are sorted by their words. Neighbours that share at least d words lie below
    one node of depth d. A window that starts o words before its prefix repeats if another
    suffix below the same node of depth 35 - o has the same o words in front.
    """
    before, windows = group["before"].to_numpy(np.int64), group["windows"].to_numpy(np.int64)
    lengths = np.array([len(w) // 8 for w in group["words"]], np.int64)
    words = np.frombuffer(b"".join(group["words"]), np.uint64)
    at = np.cumsum(lengths) - lengths + before
    last = np.cumsum(lengths)

    column = at[:, None] + np.arange(WINDOW)
    suffix = np.where(column < last[:, None], words[np.minimum(column, len(words) - 1)], np.uint64(0))
    order = np.lexsort(suffix.T[::-1])
    suffix = suffix[order]
    same = suffix[1:] == suffix[:-1]
    shared = np.where(same.all(axis=1), WINDOW, same.argmin(axis=1))

    at, before, windows = at[order], before[order], windows[order]
    front = np.zeros(len(order), np.uint64)
    nearest, farthest = np.full(len(order), -1), np.full(len(order), -1)
    for o in range(WINDOW - PREFIX + 1):
        if o:
            front = front * _MIX + words[np.maximum(at - o, 0)] + np.uint64(1)
        node = np.append(0, np.cumsum(shared < WINDOW - o)).astype(np.uint64)
        has = np.flatnonzero((o <= before) & (o > before - windows))
        if not len(has):
            continue
        _, which, count = np.unique((front[has] ^ (node[has] * _MIX)) * _MIX + node[has], return_inverse=True, return_counts=True)
        again = has[count[which] > 1]
        farthest[again] = o
        nearest[again[nearest[again] < 0]] = o
    found = np.flatnonzero(farthest >= 0)
    rows = group.iloc[order[found]]
    prefix_at = rows["first"].to_numpy(np.int64) + before[found]
    return pd.DataFrame(
        {
            "row_key": rows["row_key"].to_numpy(),
            "first": prefix_at - farthest[found], "end": prefix_at - nearest[found] + WINDOW,
        }
    )


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without the words of their ranges."""
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            words = words_of(text)
            gone = np.zeros(len(words), bool)
            for r in ranges if ranges is not None else ():
                gone[r["first"] : r["end"]] = True
            n = int(gone.sum())
            kept = words if not n else [words[i] for i in np.flatnonzero(~gone)]
            texts.append(b" ".join(kept).decode("utf-8"))
            counts.append(len(words))
            removed.append(n)
        yield pd.DataFrame({"row_id": batch["row_id"], "text": texts, "n_words": counts, "n_removed": removed})


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``(row_key, first, end)``: ranges of words, end exclusive, that repeated windows cover.

    ``docs`` has ``row_key`` (equal for equal rows), ``text_key`` (equal for equal texts) and
    ``text``, none of them null. A text that occurs twice is covered as a whole.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "passage-prefixes")
    fields = ("prefix", "around", "first", "windows", "before")
    marked = docs.select("row_key", "text_key", "text").mapInPandas(
        _prefixes,
        "row_key binary, text_key binary, prefix array<long>, around array<long>, first array<int>, "
        "windows array<int>, before array<int>",
    )
    marked.withColumn("mark", F.monotonically_increasing_id()).write.parquet(path)
    marks = spark.read.parquet(path)
    copies = marks.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("mark").alias("lead")).where("copies > 1")
    copies = SizedLookup.build(copies, key="text_key", weight="copies", max_broadcast_rows=BROADCAST_KEYS)
    whole = copies.inner(marks.select("row_key", "text_key"), "text_key").select(
        "row_key", F.lit(0).alias("first"), F.lit(WHOLE).alias("end")
    )

    texts = copies.left(marks, "text_key").where("lead is null or lead = mark")
    suffixes = texts.select("row_key", F.inline(F.arrays_zip(*fields)))
    shared = suffixes.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    shared = SizedLookup.build(shared, key="prefix", weight="n", max_broadcast_rows=BROADCAST_KEYS)
    path = scratch_path(spark, "passage-suffixes")
    place = F.struct("prefix", "first", "windows", "before").alias("place")
    shared.inner(suffixes, "prefix").select("row_key", F.struct("prefix", "around").alias("kind"), place).write.parquet(path)
    found = spark.read.parquet(path)

    path = scratch_path(spark, "passage-kinds")
    found.groupBy("kind").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "place")).alias("lead")).write.parquet(path)
    kinds = spark.read.parquet(path)
    twice = SizedLookup.build(
        kinds.where("n > 1").select("kind", "n"), key="kind", weight="n", max_broadcast_rows=BROADCAST_KEYS
    )
    end = F.col("place.first") + F.col("place.windows") - 1 + WINDOW
    certain = twice.inner(found, "kind").select("row_key", "place.first", end.alias("end"))

    crowds = kinds.groupBy("kind.prefix").agg(F.count("*").alias("size")).where(F.col("size") > CROWDED)
    crowds = SizedLookup.build(crowds, key="prefix")
    leads = crowds.left(kinds.select("lead.*", "kind.prefix"), "prefix")

    def read_again(leads: DataFrame, read, schema: str) -> DataFrame:
        listed = leads.groupBy("row_key").agg(F.collect_list("place").alias("places"))
        return docs.join(listed, "row_key").mapInPandas(read, schema)

    held = read_again(
        leads.where("size is null"), _suffixes,
        "prefix long, row_key binary, first int, before int, windows int, words binary",
    )
    group = F.pmod(F.xxhash64("prefix"), F.lit(-(-kinds.count() // CROWDED) or 1))
    covered = held.groupBy(group.alias("group")).applyInPandas(repeats, "row_key binary, first int, end int")
    if crowds.rows:
        windows = read_again(leads.where("size is not null"), _windows, "window binary, row_key binary, first int")
        again = SizedLookup.build(
            windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1"),
            key="window", weight="n", max_broadcast_rows=BROADCAST_KEYS,
        )
        windows = again.inner(windows, "window").select("row_key", "first", (F.col("first") + WINDOW).alias("end"))
        covered = covered.unionByName(windows)
    return whole.unionByName(certain).unionByName(covered)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: every document without its repeated windows.

    Words end at ASCII white space and are compared as they stand; the kept ones are joined
    by single spaces. Windows are judged on the input: all occurrences of a repeated passage
    go, and none is kept for the removal of another. Texts under 35 words stay whole.

    A null text has no words. Repeated rows are copies of each other, whatever their ids, so
    both lose their windows; rows without an id are treated like all others. Other columns
    are dropped, and an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType
    row_id, text = F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))
    rows = docs.select(row_id.alias("row_id"), text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))
    # Both joins with the texts use the same key and columns, and a key that is never null gets no
    # filter in one of them only. So the plan shuffles the texts once.
    row_key = F.unhex(F.md5(F.concat("row_id", F.lit(":"), F.hex("text_key"))))
    rows = rows.withColumn("row_key", F.coalesce(row_key, F.lit(b"")))
    ranges = repeated_ranges(rows).groupBy("row_key").agg(F.collect_list(F.struct("first", "end")).alias("ranges"))
    cut = rows.join(ranges, "row_key", "left").mapInPandas(_cut, "row_id string, text string, n_words long, n_removed long")
    return cut.select(F.nullif("row_id", F.lit("")).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text", "n_words", "n_removed")
