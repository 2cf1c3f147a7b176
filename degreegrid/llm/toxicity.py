"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained, one on what toxic texts say and one on
ordinary text. A text is cut into windows of one word each; a window that the
toxic dictionary compresses to clearly fewer bytes than the ordinary one is a
hit. A saving counts in proportion to the share of the window that it covers, so
that long words do not match by chance. How many distinct windows exceed each
saving, and the largest saving, give the text's margin, which is calibrated on labelled texts kept out of the
dictionaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from degreegrid.llm.labelled import calibrate, fit_in_task, labelled_rows, sigmoid

DICTIONARY_BYTES = 16384
SAVINGS = (1.5, 2.0, 2.5, 3.0, 4.0, 5.0)
# Every window ends in the same run of blanks, so that zstandard never stores it uncompressed.
PADDING = b" " * 40
MEMO_WORDS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]
    slope: float
    offset: float


def _heads(word: str) -> list[str]:
    """Beginnings of a word that inflected forms share."""
    return [word[:n] for n in range(4, 9) if n < len(word)] + [word]


def _dictionary(words: Counter) -> bytes:
    """The commonest words up to the size limit, the commonest last, where matches cost least."""
    chosen, size = [], 0
    for word, _ in sorted(words.items(), key=lambda x: (-x[1], x[0])):
        piece = b" " + word.encode()
        if size + len(piece) > DICTIONARY_BYTES:
            break
        chosen.append(piece)
        size += len(piece)
    return b"".join(reversed(chosen)) + b" " * 8


def train_dictionaries(texts: list[str], y: np.ndarray) -> tuple[bytes, bytes]:
    """Dictionary content of both classes: words whose beginnings are at home in toxic texts, and ordinary words."""
    sets = [set(t.lower().split()) for t in texts]
    heads = {0: Counter(), 1: Counter()}
    for words, label in zip(sets, y, strict=True):
        heads[int(label)].update({h for w in words for h in _heads(w)})
    size = {k: int((y == k).sum()) for k in (0, 1)}

    def telling(head: str) -> bool:
        n = heads[1][head]
        return n >= 4 and (n + 0.5) / (size[1] + 1) >= 20 * (heads[0][head] + 0.5) / (size[0] + 1)

    known = {h for h in heads[1] if telling(h)}
    toxic, ordinary = Counter(), Counter()
    for words, label in zip(sets, y, strict=True):
        if label:
            toxic.update(w for w in words if any(h in known for h in _heads(w)))
        else:
            ordinary.update(words)
    return _dictionary(toxic), _dictionary(ordinary)


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    parameters = zstd.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=16, search_log=5, min_match=4, target_length=64,
        strategy=zstd.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstd.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class WindowScorer:
    """Bytes that the toxic dictionary saves over the ordinary one, for windows of one word."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compressors = _compressor(ordinary), _compressor(toxic)
        self.memo: dict[str, float] = {}

    def learn(self, words: set[str]) -> None:
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = [w for w in words if w not in self.memo]
        if not new:
            return
        windows = [b" " + w.encode("utf-8", "replace") + PADDING for w in new]
        sizes = np.array([len(w) for w in windows], dtype=np.uint64)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.uint64)
        segments = np.stack([starts, sizes], axis=1).tobytes()
        block = b"".join(windows)
        lengths = []
        for compressor in self.compressors:
            packed = compressor.multi_compress_to_buffer(zstd.BufferWithSegments(block, segments))
            lengths.append(np.fromiter((len(x) for x in packed), np.int64, len(packed)))
        saved = np.maximum(lengths[0] - lengths[1], 0)
        self.memo.update(zip(new, (saved**2 / (sizes - len(PADDING))).tolist(), strict=True))

    def features(self, text: str) -> tuple[np.ndarray, str]:
        """Counts of distinct windows by saving, the largest saving, and the window that has it."""
        words = set(text.lower().split())
        self.learn(words)
        saved = {w: s for w in words if (s := self.memo[w]) >= SAVINGS[0]}
        worst = max(saved, key=lambda w: (saved[w], w), default="")
        found = np.fromiter(saved.values(), np.float64, len(saved))
        counts = [np.log1p((found >= s).sum()) for s in SAVINGS]
        return np.array([*counts, saved.get(worst, 0.0), np.log1p(len(words))]), worst


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 40) -> np.ndarray:
    """Class-balanced ridge logistic regression by Newton steps; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1)) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (weight * (p - y)) + w
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w = w - np.linalg.solve(hessian, gradient)
    return w


def _fit(texts: list[str], y: np.ndarray) -> ToxicityModel:
    held = np.arange(len(y)) % 3 == 0
    toxic, ordinary = train_dictionaries([t for t, h in zip(texts, held, strict=True) if not h], y[~held])
    scorer = WindowScorer(toxic, ordinary)
    width = len(SAVINGS) + 2
    x = np.array([scorer.features(t)[0] for t, h in zip(texts, held, strict=True) if h]).reshape(-1, width)
    w = _logistic(x, y[held]) if len(set(y[held].tolist())) == 2 else np.zeros(width + 1)
    slope, offset = calibrate(x @ w[:-1] + w[-1], y[held])
    return ToxicityModel(toxic, ordinary, tuple(float(v) for v in w), slope, offset)


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 4000) -> ToxicityModel:
    """Fit dictionaries and thresholds on at most ``per_class`` labelled texts of each class, in one task.

    A third of the sample stays out of the dictionaries and sets the weights and
    the threshold. Without labels of both classes every text scores alike.
    """
    return fit_in_task(labelled_rows(docs, labels, label, per_class), _fit)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``worst_window`` to every row; a null text counts as empty.

    Columns of these names that the input already has are replaced. Rows are
    scored on their own, so repeated rows get equal scores.
    """

    @F.pandas_udf("score double, worst_window string")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer, w = WindowScorer(model.toxic, model.ordinary), np.array(model.weights)
        for batch in batches:
            found = [scorer.features(t or "") for t in batch]
            x = np.array([f[0] for f in found]).reshape(-1, len(w) - 1)
            value = sigmoid(model.slope * (x @ w[:-1] + w[-1]) + model.offset)
            yield pd.DataFrame({"score": value, "worst_window": [f[1] for f in found]})

    kept = docs.select("*", score(F.col(text)).alias("__toxicity"))
    return kept.withColumns(
        {"score": F.col("__toxicity.score"), "worst_window": F.col("__toxicity.worst_window")}
    ).drop("__toxicity")
