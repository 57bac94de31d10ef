"""The text model: exact counts, a proper distribution, and a gain over single words."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderpulse.llm import text_probability as tp


def test_counts_and_base_scores_equal_a_plain_count(spark):
    rows = [(1, "The cat  sat\non THE mat"), (2, "the dog"), (3, None), (4, ""), (5, "unseen cat Ünï"), (5, "unseen cat Ünï"), (None, "the")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int")
    found = tp.text_probability(docs, F.col("doc_id") != 5).collect()
    tokens = {i: [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), ""] for i, t in rows}
    counts = Counter(w for i in (1, 2, 3, 4) for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -1e6 < r.score < 0


def test_word_probabilities_sum_to_less_than_one():
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("abc", k=draw.randrange(1, 9))) for _ in range(3000)})
    counts = np.array([draw.choice([0, 0, 1, 2, 50]) for _ in words], float)
    keys, seen = tp.count_contexts(pa.array(words), counts)
    logs = tp.spell(pa.array(words), counts, tp.short_contexts(keys, seen, tp.count_pairs(keys, seen)))
    assert 0.5 < (10**logs).sum() <= 1.0001


def test_next_byte_probabilities_sum_to_one_with_a_large_vocabulary():
    draw = np.random.default_rng(6)
    letters = draw.integers(97, 123, (400_000, 8)).astype(np.uint8)
    words = pa.array(sorted({row.tobytes().decode() for row in letters}))
    keys, seen = tp.count_contexts(words, np.ones(len(words)))
    before = np.concatenate([keys[:: len(keys) // 50] >> np.uint64(8), draw.integers(0, 1 << 40, 50).astype(np.uint64)])
    following = (before[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).ravel()
    short = tp.short_contexts(np.concatenate([keys, following]), np.concatenate([seen, np.zeros(len(following))]), tp.count_pairs(keys, seen))
    assert np.allclose(short.probability(following).reshape(-1, 256).sum(axis=1), 1)


def test_texts_of_a_known_kind_beat_the_word_baseline(spark):
    """Made-up texts in two vocabularies; every fifth is kept out of learning."""
    draw = random.Random(4)
    rows = [(i, " ".join(f"{'xy'[i % 2]}{int(draw.paretovariate(0.8))}" for _ in range(60)), "xy"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    scored = tp.text_probability(docs, F.col("doc_id") % 5 != 0, F.col("kind")).where("doc_id % 5 = 0")
    score, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_without_training_texts_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = tp.text_probability(docs, F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in found) == [(1, 3, 0, 0), (2, 1, 0, 0)]
    assert tp.text_probability(docs.limit(0), F.lit(True)).count() == 0
