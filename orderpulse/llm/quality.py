"""Text quality from a generalised additive model with pairwise interactions.

Each feature of a text falls into one of a few bins, and the model keeps one number per bin of
every feature and per cell of the most useful feature pairs.  A score is the sum of those
numbers through a logistic curve, so each feature's effect can be read from its table.  The
tables are learned by boosting shallow trees on one feature after the other, round after
round, and then on the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderpulse.llm.labels import sample_labelled
from orderpulse.llm.words import slices, split_words

MAX_LABELLED = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 150
RATE = 0.1
#: Bytes by kind; every other byte belongs to a letter outside ASCII.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "blank": b" \t\r\v\f",
    "line": b"\n",
    "stop": b".,;:?'\"()-",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = [*BYTE_KINDS, "length", "word_length", "distinct_words", "top_word", "repeated_run", "long_words", "symbol_words"]


def features(texts: pa.Array) -> np.ndarray:
    """One row per text with the columns ``FEATURES``; a null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    batch = split_words(texts)
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    counts, text = np.diff(batch.starts), batch.text_of_word()
    result = np.zeros((len(texts), len(FEATURES)))
    kinds = np.full(256, len(BYTE_KINDS), np.uint8)
    for k, members in enumerate(BYTE_KINDS.values()):
        kinds[list(members)] = k
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    starts = np.concatenate([[0], np.cumsum(size)])
    kind_of_byte, filled = kinds[data], size > 0
    for k in range(len(BYTE_KINDS)):
        if filled.any():
            result[filled, k] = np.add.reduceat((kind_of_byte == k).view(np.uint8), starts[:-1][filled], dtype=np.int64) / size[filled]
    at = len(BYTE_KINDS)
    result[:, at] = np.log1p(size)
    result[:, at + 1] = size / np.maximum(counts, 1)
    if len(batch.codes):
        pairs, times = np.unique(text * len(batch.distinct) + batch.codes, return_counts=True)
        owner = pairs // len(batch.distinct)
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        result[:, at + 2] = np.bincount(owner, minlength=len(texts)) / np.maximum(counts, 1)
        result[owner[first], at + 3] = np.maximum.reduceat(times, first) / counts[owner[first]]
        again = np.concatenate([[False], (batch.codes[1:] == batch.codes[:-1]) & (text[1:] == text[:-1])])
        length = pc.binary_length(batch.distinct).to_numpy(zero_copy_only=False)
        symbols = pc.match_substring_regex(batch.distinct, r"[!#$%&*+/<=>@\[\\\]^_`{|}~]").to_numpy(zero_copy_only=False)
        for k, flags in enumerate((again, (length > 12)[batch.codes], symbols[batch.codes]), at + 4):
            result[:, k] = batch.sums(flags) / np.maximum(counts, 1)
    return result


def _tree(slope: np.ndarray, curve: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Steps of a tree over ordered bins with up to ``leaves`` leaves, split where the gain is largest."""
    parts = [(0, len(slope))]
    total_slope, total_curve = np.concatenate([[0], np.cumsum(slope)]), np.concatenate([[0], np.cumsum(curve)])

    def gain(a, b):
        return (total_slope[b] - total_slope[a]) ** 2 / (total_curve[b] - total_curve[a] + 1.0)

    while len(parts) < leaves:
        best = (1e-6, None, 0)
        for part in parts:
            cuts = np.arange(part[0] + 1, part[1])
            if len(cuts):
                gains = gain(part[0], cuts) + gain(cuts, part[1]) - gain(*part)
                best = max(best, (gains.max(), part, int(cuts[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    steps = np.zeros(len(slope))
    for a, b in parts:
        steps[a:b] = (total_slope[b] - total_slope[a]) / (total_curve[b] - total_curve[a] + 1.0)
    return steps


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, float]:
    """Steps of a tree that splits one feature and then each side by the other; and its gain."""
    best = (np.zeros(slope.shape), 0.0)
    for turned in (False, True):
        s, c = (slope.T, curve.T) if turned else (slope, curve)
        for cut in range(1, len(s)):
            steps = np.vstack([np.tile(_tree(s[side].sum(axis=0), c[side].sum(axis=0), 2), (n, 1)) for side, n in ((slice(cut), cut), (slice(cut, None), len(s) - cut))])
            gain = float((steps * s - 0.5 * steps**2 * c).sum())
            if gain > best[1]:
                best = (steps.T if turned else steps, gain)
    return best


@dataclass
class QualityModel:
    """Bin edges of each feature, one table per feature and one per pair of features."""

    constant: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of ``features``."""
        total = np.full(len(x), self.constant)
        for k, edges in enumerate(self.edges):
            total += self.tables[k][np.searchsorted(edges, x[:, k])]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.coarse[a], x[:, a]), np.searchsorted(self.coarse[b], x[:, b])]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost the feature tables in cycles, choose the pairs with most left to explain, boost them."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for column in x.T]
    coarse = [np.unique(np.quantile(column, np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) if len(x) else np.zeros(0) for column in x.T]
    model = QualityModel(float(np.log(share / (1 - share))), edges, coarse, np.zeros((x.shape[1], BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if not 0 < labels.sum() < len(labels):
        return model
    fine = [np.searchsorted(e, column) for e, column in zip(edges, x.T)]
    rough = [np.searchsorted(e, column) for e, column in zip(coarse, x.T)]
    total = np.full(len(x), model.constant)

    def sums(cells, n):
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - p, minlength=n), np.bincount(cells, p * (1 - p), minlength=n)

    for _ in range(ROUNDS):
        for k, cells in enumerate(fine):
            steps = RATE * _tree(*sums(cells, BINS))
            model.tables[k] += steps
            total += steps[cells]
    square = (PAIR_BINS, PAIR_BINS)
    cells = {(a, b): rough[a] * PAIR_BINS + rough[b] for a, b in combinations(range(x.shape[1]), 2)}
    left = {pair: _pair_tree(*(v.reshape(square) for v in sums(at, PAIR_BINS**2)))[1] for pair, at in cells.items()}
    model.pairs = sorted(left, key=left.get, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), *square))
    for _ in range(ROUNDS // 5):
        for k, pair in enumerate(model.pairs):
            steps = RATE * _pair_tree(*(v.reshape(square) for v in sums(cells[pair], PAIR_BINS**2)))[0]
            model.pair_tables[k] += steps
            total += steps.ravel()[cells[pair]]
    return model


def _featured(docs: DataFrame, keep: str):
    """``keep`` and an array of features for every row; only numbers leave the workers."""
    kind = docs.schema[keep].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch)):
            yield pa.RecordBatch.from_arrays([rows[0], pa.array(list(features(rows["text"])), pa.list_(pa.float64()))], [keep, "x"])

    return docs.select(keep, "text").mapInArrow(measure, f"{keep} {kind}, x array<double>")


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from at most ``max_labelled`` documents with a ``quality`` label.

    The driver receives only their features.  Without labels every text scores one half.
    """
    table = _featured(sample_labelled(docs, labels, "quality", max_labelled), "label").toArrow()
    x = np.array(table["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(x, table["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """``key`` and a ``score`` from 0 to 1 for every row of ``docs``; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch)):
            yield pa.RecordBatch.from_arrays([rows[0], pa.array(sent.value.score(features(rows["text"])))], [key, "score"])

    return docs.select(key, "text").mapInArrow(score, f"{key} {kind}, score double")
