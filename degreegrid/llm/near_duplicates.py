"""Near duplicates by a chosen-path set similarity join.

Every text becomes the set of its word shingles and a signature of minwise
tokens. A search tree branches all sets by the smallest token under a chosen
minwise order, so that similar sets tend to share a branch; a crowded branch
is split again by further orders, a small one is compared exhaustively on
signatures. Independent trees are repeated until a pair at the threshold is met
with near certainty. Pairs that pass are confirmed on the full sets.

Within a branch only a maximum spanning forest of the likely pairs is confirmed
first. Sets that still have a likely partner in another group then meet again in
their branches, with their full shingle sets, and every link that joins two groups
is found there. That gives the same groups as confirming all pairs, without
listing the pairs inside large groups of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.operators.components import connected_components
from degreegrid.operators.lookup import SizedLookup
from degreegrid.runtime import reliable_checkpoint

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
ORDERS = 64
TREES = 10
# A pair at the threshold agrees on 48 of 64 orders, give or take 3.5; 30 is five deviations below.
LIKELY = 30
LEAF = 2000
SPLITS = 3
MAX_DEPTH = 6
HASH_BYTES = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RNG = np.random.default_rng(11)
_SCALE = _RNG.integers(1, 2**63, ORDERS, dtype=np.uint64) | np.uint64(1)
_SHIFT = _RNG.integers(0, 2**63, ORDERS, dtype=np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 40-bit hashes of the distinct word shingles; A-Z are folded, words end at ASCII white space.

    A text with fewer words than a shingle is one shingle; a text without words is the empty set.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(h))
    rolled = h[: len(h) - width + 1].copy()
    for k in range(1, width):
        rolled = rolled * _MIX + h[k : len(h) - width + 1 + k]
    rolled = (rolled ^ (rolled >> np.uint64(31))) * _MIX + np.uint64(width)
    return np.unique(rolled >> np.uint64(64 - 8 * HASH_BYTES))


def signature(shingles: np.ndarray) -> bytes:
    """The smallest token of the set under each minwise order, 32 bits each."""
    low = np.full(ORDERS, 2**32 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        values = (part[None, :] * _SCALE[:, None] + _SHIFT[:, None]) >> np.uint64(32)
        low = np.minimum(low, values.min(axis=1))
    return low.astype(np.uint32).tobytes()


def _pack(shingles: np.ndarray) -> bytes:
    return shingles.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view(np.uint64).ravel()


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch["text"]]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "sig": [signature(s) if len(s) else None for s in sets],
            }
        )


def _packed_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch["text"]]
        yield pd.DataFrame(
            {"set_id": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "shingles": [_pack(s) for s in sets]}
        )


def _forest(sig: np.ndarray) -> list[tuple[int, int]]:
    """Edges of a maximum spanning forest over the pairs that agree on at least ``LIKELY`` orders."""
    n = len(sig)
    best, parent, open_ = np.full(n, -1), np.zeros(n, np.int64), np.ones(n, bool)
    edges, current = [], 0
    for _ in range(n - 1):
        open_[current] = False
        agree = (sig == sig[current]).sum(axis=1)
        closer = open_ & (agree > best)
        best[closer], parent[closer] = agree[closer], current
        current = int(np.argmax(np.where(open_, best, -2)))
        if best[current] >= LIKELY:
            edges.append((int(parent[current]), current))
    return edges


def _apart(sig: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Members that have a likely partner in another group."""
    found = np.zeros(len(sig), bool)
    for i in range(len(sig) - 1):
        agree = (sig[i + 1 :] == sig[i]).sum(axis=1)
        other = (agree >= LIKELY) & (group[i + 1 :] != group[i])
        found[i] |= other.any()
        found[i + 1 :] |= other
    return found


def _joining(sets: list[np.ndarray], group: np.ndarray) -> list[tuple[int, int]]:
    """Confirmed links that join groups: one for each two groups that become one.

    Members outside the largest group are held against all members through an
    inverted index of the branch's shingles.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(token))
    starts, offsets = np.concatenate([[0], ends[:-1]]), np.concatenate([[0], np.cumsum(sizes)])
    group, largest, edges = group.copy(), np.bincount(group).argmax(), []
    for i in np.flatnonzero(group != largest).tolist():
        own = token[offsets[i] : offsets[i + 1]]
        met = np.concatenate([holders[starts[t] : ends[t]] for t in own])
        both = np.bincount(met, minlength=len(sets))
        linked = 100 * both >= SIMILAR_PERCENT * (sizes[i] + sizes - both)
        for other in np.unique(group[linked]).tolist():
            if other != group[i]:
                edges.append((i, int(np.flatnonzero(linked & (group == other))[0])))
                group[group == other] = group[i]
    return edges


def _whole_branches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Rows of complete branches, and where each begins and ends; rows arrive sorted by branch."""

    def bounded(rows: pd.DataFrame) -> tuple[pd.DataFrame, list[tuple[int, int]]]:
        cuts = [0, *(np.flatnonzero(np.diff(rows["branch"].to_numpy())) + 1).tolist(), len(rows)]
        return rows, [(lo, hi) for lo, hi in zip(cuts[:-1], cuts[1:], strict=True) if hi - lo > 1]

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows):
            last = rows["branch"].to_numpy() == rows["branch"].iloc[-1]
            rest = rows[last].reset_index(drop=True)
            if not last.all():
                yield bounded(rows[~last].reset_index(drop=True))
    if rest is not None:
        yield bounded(rest)


def _pairs(ids: np.ndarray, edges: list[tuple[int, int]]) -> pd.DataFrame:
    ends = [sorted((ids[i], ids[j])) for i, j in edges]
    return pd.DataFrame(ends, columns=["a", "b"], dtype=object)


def _likely_forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, bounds in _whole_branches(batches):
        sig = np.frombuffer(b"".join(rows["sig"]), np.uint32).reshape(-1, ORDERS)
        edges = [(lo + i, lo + j) for lo, hi in bounds for i, j in _forest(sig[lo:hi])]
        yield _pairs(rows["set_id"].to_numpy(), edges)


def _still_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, bounds in _whole_branches(batches):
        sig = np.frombuffer(b"".join(rows["sig"]), np.uint32).reshape(-1, ORDERS)
        group, found = pd.factorize(rows["component"])[0], np.zeros(len(rows), bool)
        for lo, hi in bounds:
            found[lo:hi] = _apart(sig[lo:hi], group[lo:hi])
        yield rows.loc[found, ["branch", "set_id", "component"]]


def _joining_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, bounds in _whole_branches(batches):
        edges = []
        for lo, hi in bounds:
            group = pd.factorize(rows["component"].iloc[lo:hi])[0]
            edges += [(lo + i, lo + j) for i, j in _joining([_unpack(x) for x in rows["shingles"].iloc[lo:hi]], group)]
        yield _pairs(rows["set_id"].to_numpy(), edges)


def _token(order: int) -> F.Column:
    return F.substring("sig", order * 4 + 1, 4)


def _deal(crowded: DataFrame) -> DataFrame:
    """Deal the sets of crowded branches into blocks of about half a leaf.

    The branch's smallest set, and every set known to be in another group than it,
    is copied to all blocks; so each pair of sets in different groups meets.
    """
    lead = crowded.groupBy("branch").agg(F.min(F.struct("set_id", "component")).alias("lead"))
    last = F.floor(F.col("size") / (LEAF // 2)).cast("int")
    anchor = (F.col("set_id") == F.col("lead.set_id")) | ~F.col("component").eqNullSafe(F.col("lead.component"))
    own = F.array(F.pmod(F.xxhash64("set_id"), last + 1).cast("int"))
    blocks = F.explode(F.when(anchor, F.sequence(F.lit(0), last)).otherwise(own)).alias("block")
    dealt = crowded.join(lead, "branch").select("branch", "set_id", "component", blocks)
    return dealt.select(F.xxhash64("branch", "block").alias("branch"), "set_id", "component")


def chosen_paths(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Branches ``(branch, set_id, size)`` of all trees: those to compare as they are, and crowded ones if any.

    A branch of one set is dropped. One of more than ``LEAF`` sets is split by
    ``SPLITS`` further orders per level; what is still crowded after ``MAX_DEPTH``
    levels holds nearly identical sets.
    """
    roots = F.explode(F.array(*[F.xxhash64(F.lit(t), _token(t)) for t in range(TREES)]))
    level, leaves = sets.select(roots.alias("branch"), "set_id"), None
    for depth in range(1, MAX_DEPTH + 1):
        sizes = level.groupBy("branch").agg(F.count("*").alias("size")).where("size > 1")
        level = reliable_checkpoint(level.join(sizes, "branch").select("branch", "set_id", "size"))
        small = level.where(F.col("size") <= LEAF)
        leaves = small if leaves is None else leaves.unionAll(small)
        crowded = level.where(F.col("size") > LEAF)
        if crowded.isEmpty():
            return leaves, None
        picks = F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))).alias("pick")
        order = F.pmod(F.xxhash64("branch", "pick"), F.lit(ORDERS - TREES)).cast("int") + TREES
        level = (
            crowded.select("branch", "set_id", picks)
            .join(sets.select("set_id", "sig"), "set_id")
            .select(F.xxhash64("branch", "pick", F.col("sig").substr(order * 4 + 1, F.lit(4))).alias("branch"), "set_id")
        )
    return leaves, crowded


def _in_branches(rows: DataFrame) -> DataFrame:
    return rows.repartition("branch").sortWithinPartitions("branch", "set_id")


def _full_sets(ids: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``(set_id, shingles)`` of the given sets, made again from their texts."""
    keys = SizedLookup.build(ids.distinct().join(sets, "set_id").select("text_key").distinct(), key="text_key")
    made = keys.inner(texts, "text_key").select("text").mapInPandas(_packed_sets, "set_id binary, shingles binary")
    return made.groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            both = len(np.intersect1d(_unpack(x), _unpack(y), assume_unique=True))
            out.append(100 * both >= SIMILAR_PERCENT * ((len(x) + len(y)) // HASH_BYTES - both))
        return pd.Series(out, dtype=bool)

    full = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), sets, texts)
    first = pairs.join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
    joined = first.join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
    return joined.where(similar("x", "y")).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links of at least 75 % shared shingles
    reach. Texts without words (null, empty or blank) are linked with nothing.
    Repeated rows come back as often as they went in; a null id never names a
    group unless it has no other member. Other columns are ignored.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    signed = reliable_checkpoint(
        texts.mapInPandas(_signed, "doc_id long, text_key long, n_shingles long, set_id binary, sig binary")
    )
    sets = reliable_checkpoint(
        signed.where("set_id is not null").groupBy("set_id")
        .agg(F.first("sig").alias("sig"), F.first("text_key").alias("text_key"))
    )
    leaves, crowded = chosen_paths(sets)

    unknown = F.lit(None).cast("binary").alias("component")
    branches = leaves.select("branch", "set_id", unknown)
    if crowded is not None:
        branches = branches.unionAll(_deal(crowded.select("*", unknown)))
    signatures = sets.select("set_id", "sig")
    likely = _in_branches(branches.join(signatures, "set_id")).mapInPandas(_likely_forests, "a binary, b binary")
    links = reliable_checkpoint(_confirmed(reliable_checkpoint(likely.distinct()), sets, texts))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")

    known = F.coalesce("component", "set_id").alias("component")
    grouped = leaves.where("size > 2").join(groups, "set_id", "left").select("branch", "set_id", known)
    mixed = grouped.groupBy("branch").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    branches = grouped.join(mixed.select("branch"), "branch", "left_semi")
    if crowded is not None:
        left = crowded.join(groups, "set_id", "left").select("branch", "set_id", "size", known)
        branches = branches.unionAll(_deal(left))
    apart = _in_branches(branches.join(signatures, "set_id")).select("branch", "set_id", "component", "sig")
    apart = reliable_checkpoint(apart.mapInPandas(_still_apart, "branch long, set_id binary, component binary"))
    full = apart.join(_full_sets(apart.select("set_id"), sets, texts), "set_id")
    more = reliable_checkpoint(_in_branches(full).mapInPandas(_joining_links, "a binary, b binary").distinct())
    if not more.isEmpty():
        groups = connected_components(links.unionAll(more), "a", "b").withColumnRenamed("node", "set_id")

    rows = signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    named = rows.join(least, "component", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return named.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
