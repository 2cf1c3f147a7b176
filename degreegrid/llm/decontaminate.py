"""Benchmark passages in documents, found by their templates.

Numbers, units and names are replaced by typed placeholders, and windows of the
resulting tokens are looked up among the benchmark's windows. Matched windows on
one alignment are then compared token by token: the passage counts when enough
of the item is covered and its slots are consistent, that is, equal values in the
item stand for equal values in the document. This also finds questions that were
given new numbers or names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8
MIN_TOKENS = 5
COVERED = 0.5
LONG_RUN = 13
ITEMS_PER_PASS = 20_000

UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hrs hours minutes seconds days weeks months years "
    "kmh mph w kw kwh v a hz khz mhz ghz b kb mb gb tb c f k usd eur gbp dollars euros pounds percent".split()
)
NUMBER, UNIT, NAME, MEASURE = 1, 2, 3, 4
_STRIP = ".,;:!?\"'()[]{}<>«»“”‘’…*_`|"
_NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*(%|[^\W\d]{0,3})")
_WORDS_KEPT = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Canonical:
    """Token codes of texts: 1 to 4 for placeholders, a word hash otherwise."""

    def __init__(self) -> None:
        self._reset()

    def _reset(self) -> None:
        self.ids: dict[str, int] = {}
        self.code = np.zeros(1024, np.uint64)
        self.capital = np.zeros(1024, bool)
        self.ends = np.zeros(1024, bool)

    def _learn(self, word: str) -> int:
        i = len(self.ids)
        if i == len(self.code):
            self.code, self.capital, self.ends = (np.concatenate([x, np.zeros_like(x)]) for x in (self.code, self.capital, self.ends))
        core = word.strip(_STRIP)
        low = core.lower()
        if m := _NUMBER.fullmatch(core):
            code = MEASURE if m[1] else NUMBER
        else:
            code = xxhash.xxh3_64_intdigest(low) | 8
        self.code[i] = code
        self.capital[i] = core[:1].isupper() and code > 8
        self.ends[i] = word[-1] in ".!?:\"”»" or not core
        self.ids[word] = i
        return i

    def of(self, words: list[str]) -> np.ndarray:
        if len(self.ids) > _WORDS_KEPT:
            self._reset()
        known = self.ids.get
        found = [i if (i := known(w)) is not None else self._learn(w) for w in words]
        at = np.array(found, np.int64)
        code = self.code[at]
        if len(at):
            inside = np.concatenate([[False], ~self.ends[at[:-1]]])
            code[self.capital[at] & inside] = NAME
            numbers = np.flatnonzero(code[:-1] == NUMBER)
            for i in numbers[np.isin(code[numbers + 1], _UNIT_CODES)]:
                code[i + 1] = UNIT
        return code


_UNIT_CODES = np.array([xxhash.xxh3_64_intdigest(u) | 8 for u in sorted(UNITS)], np.uint64)


def _windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Rolling hash of every run of ``width`` tokens."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    rolled = codes[:n].copy()
    for k in range(1, width):
        rolled = rolled * _MIX + codes[k : k + n]
    return rolled ^ (rolled >> np.uint64(32))


@dataclass(frozen=True)
class Templates:
    """Windows of benchmark items, sorted by hash, for each window width in use."""

    items: list[tuple[int, list[str]]]
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, rows: list[tuple[int, str]]) -> Templates:
        items = [(i, t.split()) for i, t in rows]
        found: dict[int, list] = defaultdict(list)
        canonical = Canonical()
        for n, (_, words) in enumerate(items):
            if len(words) < MIN_TOKENS:
                continue
            width = min(WINDOW, len(words))
            codes = canonical.of(words)
            for at, h in enumerate(_windows(codes, width)):
                # A window of placeholders alone says nothing about its source.
                if (codes[at : at + width] > 8).sum() * 2 >= width:
                    found[width].append((h, n, at))
        windows = {}
        for width, entries in found.items():
            entries.sort()
            h, n, at = zip(*entries, strict=True)
            windows[width] = np.array(h, np.uint64), np.array(n), np.array(at)
        return cls(items, windows)


def _consistent(own: list[str], said: list[str]) -> tuple[bool, int]:
    """Whether differing tokens map one value to one value; and how many values differ."""
    slots: dict[str, str] = {}
    for a, b in zip(own, said, strict=True):
        a, b = a.strip(_STRIP).lower(), b.strip(_STRIP).lower()
        if slots.setdefault(a, b) != b:
            return False, 0
    return True, sum(a != b for a, b in slots.items())


def match_items(words: list[str], codes: np.ndarray, templates: Templates) -> list[tuple[int, int, int, float, int]]:
    """``(item_id, first word, word after the last, covered share, changed values)`` of items found in a text."""
    aligned: dict[tuple[int, int], set[int]] = defaultdict(set)
    for width, (hashes, items, places) in templates.windows.items():
        own = _windows(codes, width)
        left = np.searchsorted(hashes, own)
        hit = np.flatnonzero(hashes[np.minimum(left, len(hashes) - 1)] == own)
        for at in hit.tolist():
            k = int(left[at])
            while k < len(hashes) and hashes[k] == own[at]:
                aligned[int(items[k]), at - int(places[k])].update(range(int(places[k]), int(places[k]) + width))
                k += 1
    best: dict[int, tuple[int, int, int, float, int]] = {}
    for (item, shift), covered in aligned.items():
        item_id, own_words = templates.items[item]
        places = sorted(covered)
        share = len(places) / len(own_words)
        if share < COVERED and len(places) < LONG_RUN:
            continue
        good, changed = _consistent([own_words[p] for p in places], [words[p + shift] for p in places])
        if good and (item_id not in best or best[item_id][3] < share):
            best[item_id] = item_id, places[0] + shift, places[-1] + shift + 1, share, changed
    return sorted(best.values())


MATCHES = "array<struct<item_id:long,first_word:long,end_word:long,covered:double,changed:long>>"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``benchmark_items``, the benchmark items found in each text, to every row of ``docs``.

    The benchmark is a stated query set: it is held against all documents in blocks
    of at most ``ITEMS_PER_PASS`` items, which bounds what is sent to a task. Items
    of fewer than ``MIN_TOKENS`` words are too common to be told from ordinary text
    and match nothing, as do null texts.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = docs
    parts = []
    for n in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n) if passes > 1 else items
        templates = Templates.build([(r.item_id, r.text) for r in block.toLocalIterator()])
        parts.append(f"__items_{n}")
        found = found.withColumn(parts[-1], _matcher(templates)(F.col(text)))
    return found.withColumn("benchmark_items", F.concat(*parts)).drop(*parts)


def _matcher(templates: Templates):
    @F.pandas_udf(MATCHES)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        canonical = Canonical()
        names = ("item_id", "first_word", "end_word", "covered", "changed")
        for batch in batches:
            out = []
            for t in batch:
                words = (t or "").split()
                found = match_items(words, canonical.of(words), templates) if words and templates.windows else []
                out.append([dict(zip(names, f, strict=True)) for f in found])
            yield pd.Series(out, dtype=object)

    return match
