"""How document filters interact: what each removes in every order of application.

A document is described by the filters that it fails.  Documents that fail the same filters
behave alike in every order, so they are counted first.  For one order of filters, a failing
filter counts with its position in that order and a passed one with infinity; the minimum is the
step at which the documents go.  Taking that minimum for all failure patterns and all orders at
once gives one table of removal steps, over which the counts are scattered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.storage import stored
from orderpulse.llm.word_bytes import UNSPACED, read_words
from orderpulse.llm.words import slices

#: The filters in bit order: short, repetitive, shouting, markup, copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_MARKUP = np.zeros(256, bool)
_MARKUP[list(MARKUP)] = True
_CHARACTER = np.array([byte & 0xC0 != 0x80 for byte in range(256)])

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)


def failures(texts: pa.Array) -> np.ndarray:
    """The filters A to D that each text fails, as bits."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    bounds = np.concatenate([[0], np.cumsum(sizes)])

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(kind[data]), bounds))

    words = read_words(texts, UNSPACED, lower=False)
    text = words.text_of_word()
    coded = words.cut(words.at, words.at + words.size).dictionary_encode()
    kinds = max(1, len(coded.dictionary))
    distinct = np.bincount(np.unique(text * kinds + coded.indices.to_numpy(zero_copy_only=False)) // kinds, minlength=len(texts))
    total = np.diff(words.first)
    failing = [
        total < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * total,
        100 * count(_CAPITAL) > MAX_CAPITALS_PERCENT * count(_CHARACTER),
        count(_MARKUP) > 0,
    ]
    return sum(fails.astype(np.int64) << bit for bit, fails in enumerate(failing))


def audit(pattern: np.ndarray, documents: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """The columns ``COUNTS`` for every order and step, from document counts per failure pattern.

    Orders are those of ``itertools.permutations``.  All results have a row per order and a
    column per step.
    """
    size = len(FILTERS)
    orders = np.array(list(permutations(range(size))))
    position = np.argsort(orders, axis=1)
    fails = (pattern[:, None] >> np.arange(size) & 1).astype(bool)
    # patterns x orders: the smallest position among the failed filters; ``size`` if none fails
    step = np.where(fails[:, None, :], position[None, :, :], size).min(axis=2, initial=size)
    order = np.arange(len(orders))

    def scatter(weights: np.ndarray) -> np.ndarray:
        found = np.zeros((len(orders), size + 1), np.int64)
        np.add.at(found, (order[None, :], step), weights[:, None])
        return found[:, :size]

    removed = scatter(documents)
    failing = (documents[:, None] * fails).sum(axis=0)
    alone = (documents[:, None] * (fails & (fails.sum(axis=1) == 1)[:, None])).sum(axis=0)
    by_filter = np.zeros(size, np.int64)
    np.add.at(by_filter, orders, removed)
    return {
        "kept": documents.sum() - np.cumsum(removed, axis=1),
        "removed": removed,
        "redundant": failing[orders] - removed,
        "unique_fails": alone[orders],
        "good_lost": scatter(good),
        "toxic_lost": scatter(toxic),
        "shapley": by_filter[orders],
    }


def _audit_part(rows: pa.Table) -> pa.Table:
    columns = [rows[name].to_numpy() for name in ("pattern", "documents", "good", "toxic")]
    names = ["".join(FILTERS[i] for i in order) for order in permutations(range(len(FILTERS)))]
    found = {name: values.ravel() for name, values in audit(*columns).items()}
    steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(names))
    return pa.table({"part": [rows["part"][0].as_py()] * len(steps), "filter_order": np.repeat(names, len(FILTERS)), "step": steps, **found})


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, pattern, documents, good, toxic``: documents by language and by the filters they fail.

    Copies are first counted as if all failed filter E; then the documents with the smallest id
    among equal texts are moved to those that pass it.  Both counts are combined before a shuffle,
    so a text with very many copies is never gathered in one place.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch)):
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["part"], rows["digest"], pa.array(failures(rows["text"]))], ["doc_id", "part", "digest", "pattern"])

    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.md5(text.cast("binary"))).alias("digest"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = read.mapInArrow(measure, f"doc_id {kind}, part string, digest binary, pattern long")
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("long").alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("long").alias("toxic")
    )
    marked = measured.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Rows that repeat an id and a text stay together; there are as many entries as they have languages and labels.
    alike = marked.groupBy("doc_id", "digest", "pattern", "part", "good", "toxic").agg(F.count(F.lit(1)).alias("documents"))
    per_text = stored(alike.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("part", "pattern", "documents", "good", "toxic")).alias("rows")), "failures")
    # Without an id no document has a smaller one, so such documents pass filter E.
    firsts = per_text.where("doc_id is not null").groupBy("digest").agg(F.min_by("rows", "doc_id").alias("rows")).select("rows")
    firsts = firsts.union(per_text.where("doc_id is null").select("rows")).select(F.inline("rows"))

    def counts(rows: DataFrame, sign: int, fails_copy: int) -> DataFrame:
        times = F.col("documents") * sign
        return rows.select("part", F.col("pattern").bitwiseOR(F.lit(fails_copy)).alias("pattern"), times.alias("documents"), (times * F.col("good")).alias("good"), (times * F.col("toxic")).alias("toxic"))

    moved = counts(per_text.select(F.inline("rows")), 1, COPY).union(counts(firsts, -1, COPY)).union(counts(firsts, 1, 0))
    return moved.groupBy("part", "pattern").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, per language.

    Columns: ``part`` (the language; empty if null), ``filter_order``, ``step`` from 1, and counts
    of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed earlier), ``unique_fails`` (failing only its filter), ``good_lost`` and ``toxic_lost``
    (removed documents with those labels) and ``shapley`` (removed by its filter, summed over all
    orders).  Filters fail documents with fewer than 200 words (A), with fewer than half of their
    words distinct (B), with over 3% capitals (C), with any of ``#$%&*|`` (D), or with the text of a
    document of smaller id (E).  Null texts count as empty.  Repeated rows count each.  An empty
    table has no parts and gives no rows.
    """
    return failure_counts(docs, labels).groupBy("part").applyInArrow(_audit_part, _AUDIT)
