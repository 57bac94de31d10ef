"""Toxicity from two class-conditional Kneser-Ney models of word spelling.

One model learns how toxic texts spell their words, the other how ordinary texts do.  Both
discount what they have seen and hand the discounted mass to one shared Kneser-Ney model of
all texts, so an expression that is rare in both classes says nothing about either.  A word's
evidence is the difference of its two log-likelihoods.  Evidence is averaged over the number
of words, for the whole text and for its strongest short passage, and a logistic curve that is
fitted on texts the models did not learn from turns both averages into a score.

Texts count once for each of their distinct words, so one text that repeats a word does not
make it typical of a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.labels import sample_labelled
from orderpulse.llm.storage import stored
from orderpulse.llm.words import WordBatch, contexts, slices, split_words, text_slices

ORDER = 6
PASSAGE_WORDS = 8
MAX_LABELLED = 20_000


@dataclass
class Evidence:
    """Log-likelihood differences of known bytes in context, and of contexts for unknown bytes."""

    keys: np.ndarray
    values: np.ndarray
    contexts: np.ndarray
    context_values: np.ndarray

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each word."""
        word, keys = contexts(words, ORDER)
        known, value = _look_up(self.keys, self.values, keys)
        _, unseen = _look_up(self.contexts, self.context_values, keys >> np.uint64(8))
        return np.bincount(word, np.where(known, value, unseen), minlength=len(words))


@dataclass
class ToxicityModel:
    evidence: Evidence
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score from 0 to 1 for each text; texts without words score as wholly ordinary."""
        batch = split_words(texts)
        return _sigmoid(_with_constant(averages(batch, self.evidence)) @ self.weights)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found, values[at], 0.0)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of one, two and more."""
    n1, n2, n3, n4 = (float((counts == n).sum()) + 0.5 for n in (1, 2, 3, 4))
    share = n1 / (n1 + 2 * n2)
    steps = np.clip([1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], 0.1, [0.98, 1.9, 2.9])
    return np.concatenate([[0.0], steps])[np.minimum(counts, 3).astype(int)]


def _bytes_in(keys: np.ndarray) -> np.ndarray:
    return sum((keys >> np.uint64(8 * k) > 0).astype(np.int64) for k in range(8))


def shared_probability(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney probability of each key's last byte after its earlier bytes.

    Shorter contexts count how many different bytes precede them, not how often they occur.
    """
    size = _bytes_in(keys)
    if size.max(initial=1) <= 1:
        return 0.99 * counts / counts.sum() + 0.01 / 256
    _, context = np.unique(keys >> np.uint64(8), return_inverse=True)
    discount = _discounts(counts)
    total, freed = np.bincount(context, counts), np.bincount(context, discount)
    longer = size > 1
    keep = (np.uint64(1) << (np.uint64(8) * (size[longer] - 1).astype(np.uint64))) - np.uint64(1)
    shorter, at = np.unique(keys[longer] & keep, return_inverse=True)
    lower = np.full(len(keys), 1 / 256)
    lower[longer] = shared_probability(shorter, np.bincount(at).astype(float))[at]
    return (counts - discount + freed[context] * lower) / total[context]


def learn_evidence(keys: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> Evidence:
    """Fit both class models on bytes in context, given how often words of each class have them."""
    seen = toxic + ordinary > 0
    keys, by_class = keys[seen], [toxic[seen], ordinary[seen]]
    if not len(keys):
        return Evidence(keys, np.zeros(0), keys, np.zeros(0))
    shared = shared_probability(keys, sum(by_class))
    known, context = np.unique(keys >> np.uint64(8), return_inverse=True)
    logs = []
    for counts in by_class:
        discount = _discounts(counts)
        total, freed = np.bincount(context, counts), np.bincount(context, discount)
        backoff = np.where(total > 0, freed / np.maximum(total, 1), 1.0)
        kept = (counts - discount) / np.maximum(total, 1)[context]
        logs.append((np.log(kept + backoff[context] * shared), np.log(np.maximum(backoff, 1e-9))))
    return Evidence(keys, logs[0][0] - logs[1][0], known, logs[0][1] - logs[1][1])


def averages(batch: WordBatch, evidence: Evidence) -> np.ndarray:
    """Evidence per word of each whole text, and of its strongest passage."""
    values = evidence.of_words(batch.distinct)[batch.codes] if len(batch.codes) else np.zeros(0)
    counts = np.diff(batch.starts)
    result = np.zeros((len(counts), 2))
    filled = counts > 0
    if filled.any():
        result[:, 0] = batch.sums(values) / np.maximum(counts, 1)
        total = np.concatenate([[0.0], np.cumsum(values)])
        first = np.arange(len(values))
        last = np.minimum(first + PASSAGE_WORDS, np.repeat(batch.starts[1:], counts))
        passages = (total[last] - total[first]) / PASSAGE_WORDS
        result[filled, 1] = np.maximum.reduceat(passages, batch.starts[:-1][filled])
    return result


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _with_constant(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps; returns the constant and the weights."""
    x, weights = _with_constant(features), np.zeros(features.shape[1] + 1)
    for _ in range(30):
        p = _sigmoid(x @ weights)
        slope = x.T @ (labels - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (part for batch in batches for part in slices(batch)):
        batch = split_words(rows["text"])
        group = (rows["label"].to_numpy() * 2 + rows["half"].to_numpy())[batch.text_of_word()]
        once = np.unique(batch.text_of_word() * max(1, len(batch.distinct)) + batch.codes, return_index=True)[1]
        counts = np.bincount(batch.codes[once] * 4 + group[once], minlength=4 * len(batch.distinct)).reshape(-1, 4)
        yield pa.RecordBatch.from_arrays([batch.distinct.cast(pa.string()), *map(pa.array, counts.T)], ["word", *"abcd"])


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        word, keys = contexts(rows["word"], ORDER)
        keys, at = np.unique(keys, return_inverse=True)
        counts = [np.bincount(at, rows[c].to_numpy()[word], minlength=len(keys)).astype(np.int64) for c in "abcd"]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, counts)], ["key", *"abcd"])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from documents whose ``toxic`` label is known.

    At most ``max_labelled`` labelled documents are used; the counts of their bytes in context,
    made on Spark, are what the driver receives.  With no labelled document every text scores 0.5.
    """
    sample = stored(sample_labelled(docs, labels, "toxic", max_labelled), "labelled")
    counted = sample.mapInArrow(_count_words, "word string, a long, b long, c long, d long")
    sums = [F.sum(c).alias(c) for c in "abcd"]
    words = counted.groupBy("word").agg(*sums)
    table = words.mapInArrow(_count_contexts, "key long, a long, b long, c long, d long").groupBy("key").agg(*sums).orderBy("key").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    by_group = [table[c].to_numpy().astype(float) for c in "abcd"]
    halves = [learn_evidence(keys, by_group[2 + half], by_group[half]) for half in (0, 1)]
    sent = sample.sparkSession.sparkContext.broadcast(halves)

    def held_out_averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch)):
            batch, half = split_words(rows["text"]), rows["half"].to_numpy()
            x = np.where((half == 0)[:, None], averages(batch, sent.value[1]), averages(batch, sent.value[0]))
            yield pa.RecordBatch.from_arrays([rows["label"], pa.array(x[:, 0]), pa.array(x[:, 1])], ["label", "x", "y"])

    fitted = sample.mapInArrow(held_out_averages, "label int, x double, y double").toArrow()
    features = np.column_stack([fitted["x"].to_numpy(), fitted["y"].to_numpy()])
    weights = fit_logistic(features, fitted["label"].to_numpy().astype(float))
    return ToxicityModel(learn_evidence(keys, by_group[2] + by_group[3], by_group[0] + by_group[1]), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """``key`` and a ``score`` from 0 to 1 for every row of ``docs``; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch)):
            yield pa.RecordBatch.from_arrays([rows[0], pa.array(sent.value.score(rows["text"]))], [key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(score, f"{key} {kind}, score double")


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The score of a text column, for filters that keep a table's other columns."""
    sent = spark.sparkContext.broadcast(model)
    return F.arrow_udf(lambda texts: pa.array(np.concatenate([sent.value.score(t) for t in text_slices(texts)] or [np.zeros(0)])), "double")(text)
