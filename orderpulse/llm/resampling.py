"""Draw documents that resemble a target collection, by importance resampling of hashed words.

Every run of words is a feature and falls into a bucket by its CRC-32.  A bucket's gain is the
logarithm of how much likelier the target collection is to use it than the documents are.  A
document's weight is its average gain, and adding Gumbel noise that depends on its id alone and
taking the highest sums draws documents without replacement, in proportion to their weights.

The distinct features of a batch are grouped by length into matrices of bytes, and the CRCs of
all rows of a matrix advance together, one column at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.storage import stored
from orderpulse.llm.word_bytes import Words, read_words
from orderpulse.llm.words import slices

BUCKETS = 10_000
#: Words are runs of digits, letters and all characters beyond ASCII; A-Z are lower-cased before.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Features of more bytes than this are rare; a matrix would hold few of them, so each is hashed by itself.
MATRIX_BYTES = 96


def _crc_table() -> np.ndarray:
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & np.uint32(1), (value >> np.uint32(1)) ^ np.uint32(0xEDB88320), value >> np.uint32(1))
    return value


CRC_TABLE = _crc_table()


def crc32_of_each(values: pa.Array) -> np.ndarray:
    """The CRC-32 of every value of a ``large_binary`` array without nulls."""
    if not len(values):
        return np.zeros(0, np.uint32)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    groups = np.flatnonzero(np.diff(sizes[order], prepend=-1))
    result = np.zeros(len(values), np.uint32)
    for low, high in zip(groups, [*groups[1:], len(order)]):
        rows, size = order[low:high], sizes[order[low]]
        if size > MATRIX_BYTES:
            result[rows] = [zlib.crc32(data[offsets[i] : offsets[i + 1]]) for i in rows]
            continue
        matrix = data[offsets[rows][:, None] + np.arange(size)]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = CRC_TABLE[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        result[rows] = crc ^ np.uint32(0xFFFFFFFF)
    return result


def feature_buckets(words: Words, longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every run of 1 to ``longest_run`` consecutive words."""
    texts, found = [], []
    for length in range(1, longest_run + 1):
        text, start, end = words.runs(length)
        coded = words.cut(start, end).dictionary_encode()
        texts.append(text)
        found.append((crc32_of_each(coded.dictionary) % np.uint32(buckets)).astype(np.int64)[coded.indices.to_numpy(zero_copy_only=False)])
    return np.concatenate(texts), np.concatenate(found)


def bucket_counts(texts: DataFrame, longest_run: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, n``: how many features of the column ``text`` fall into each bucket that has any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for rows in (part for batch in batches for part in slices(batch)):
            total += np.bincount(feature_buckets(read_words(rows["text"], WORD_BYTES), longest_run, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest_run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of log-likelihood that a feature in each bucket speaks for the target, rounded down."""
    ours = bucket_counts(docs, longest_run, buckets).select("bucket", F.col("n").alias("s"), F.lit(0).cast("long").alias("t"))
    theirs = bucket_counts(target, longest_run, buckets).select("bucket", F.lit(0).cast("long").alias("s"), F.col("n").alias("t"))
    every = docs.sparkSession.range(buckets).select(F.col("id").alias("bucket"), F.lit(0).cast("long").alias("s"), F.lit(0).cast("long").alias("t"))
    counted = stored(ours.union(theirs).union(every).groupBy("bucket").agg(F.sum("s").cast("double").alias("s"), F.sum("t").cast("double").alias("t")), "bucket-counts")
    all_s, all_t = counted.agg(F.sum("s"), F.sum("t")).first()
    ratio = (F.col("t") + 1) * F.lit(all_s + buckets) / ((F.col("s") + 1) * F.lit(all_t + buckets))
    # One row per bucket, whatever the size of the corpus.
    rows = counted.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).toArrow()
    gains = np.zeros(buckets, np.int64)
    gains[rows["bucket"].to_numpy()] = rows["gain"].to_numpy()
    return gains


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, rounded down, that depend on ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    longest_run: int = 1,
    buckets: int = BUCKETS,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    ``rank`` numbers the drawn documents from the highest score; ties go to the smaller
    ``doc_id``, a null id first.  Of the documents with at least ``min_words`` words, ``percent``
    in a hundred are drawn, rounded down; all others have a null rank.  Null and empty texts have
    no features and weight 0.  Repeated rows are documents of their own, ranked one after the
    other.  An empty target speaks for rare buckets equally and draws nearly at random.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target, longest_run, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch)):
            words = read_words(rows["text"], WORD_BYTES)
            text, bucket = feature_buckets(words, longest_run, buckets)
            n = np.bincount(text, minlength=len(rows))
            # Sums of whole numbers below 2^53 are exact in doubles.
            gain = np.bincount(text, gains.value[bucket], len(rows)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(np.diff(words.first)), pa.array(n), pa.array(gain // np.maximum(n, 1))], ["doc_id", "_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, _words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).withColumn("_may", F.col("_words") >= min_words), "scores")
    # Scores are whole numbers in a narrow range, so few rows count them all.  The noise spreads even
    # equal texts over thousands of scores, so no score holds a large share of the documents.
    per_score = scored.where("_may").groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = per_score.select("score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before"))
    among = Window.partitionBy("score", "_may").orderBy(F.col("doc_id").asc_nulls_first(), "n_features", "weight")
    drawn = scored.where("_may").count() * percent // 100
    place = F.col("_before") + F.row_number().over(among)
    return scored.join(before, "score", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("_may") & (place <= drawn), place).alias("rank")
    )
