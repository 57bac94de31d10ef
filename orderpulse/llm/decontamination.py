"""Passages of documents that repeat benchmark items, also after edits.

The runs of three words in an item that documents have are its seeds.  A run that very many texts
use says little by itself, so such runs are seeds two at a time, each with the next ones in the
item.  Documents are searched for seeds, and the words around each seed form a passage.  Passages join the items that own their seeds, and a Smith-Waterman
alignment scores how much of the item the passage has in order around the runs they share,
allowing for replaced, added and missing words.  A long stretch that repeats part of an item
almost word for word counts whatever its share of the item.

Seeds are looked up in a bitmap of fixed size, whatever the number of items.  What passes it by
chance finds no item in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.storage import stored
from orderpulse.llm.words import WordBatch, letters_apart, slices, split_words, without_punctuation, word_runs

SEED_WORDS = 3
#: A run is frequent when it occurs more often than this, and more often than in this share of the texts.
FREQUENT_TIMES, FREQUENT_SHARE = 100, 0.001
#: Two frequent runs form a seed if they start at most so many words apart.  A copy whose equal runs
#: all lie further apart has too few equal words to reach ``MIN_SCORE``.
PAIR_REACH = 8
BITMAP_BITS = 24
SLICE_BYTES = 4_000_000
#: Scores of an equal word, and of a replaced, added or missing one.
MATCH, EDIT = 2, -1
MIN_SCORE = 0.5
#: Part of an item is repeated if so many equal words remain after each edit has cost ``-STRICT_EDIT / MATCH`` of them.
PART_WORDS, STRICT_EDIT = 13, -6
SLICE_CELLS = 1 << 18


def plain_words(texts: pa.Array) -> WordBatch:
    """Words without ASCII punctuation and with A-Z lower-cased; letters of scripts without spaces are words."""
    return split_words(without_punctuation(letters_apart(texts)))


def align(items: list[np.ndarray], passages: list[np.ndarray], edit: int = EDIT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage, both as word codes.

    Returns the score as a share of the item's own, and the first and last passage word aligned.
    All pairs advance together, one item word at a time.
    """
    rows, columns = max(map(len, items)), max(map(len, passages))
    item = np.full((len(items), rows), -1, np.int64)
    passage = np.full((len(items), columns), -2, np.int64)
    for i, (a, b) in enumerate(zip(items, passages)):
        item[i, : len(a)], passage[i, : len(b)] = a, b
    # the score stands in the upper bits and the alignment's first word in the lower ones
    one = 1 << 32
    start = np.arange(columns + 1)
    above = np.tile(start, (len(items), 1))
    best, last = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    for word in item.T:
        step = np.where(passage == word[:, None], MATCH * one, edit * one)
        now = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] + edit * one), start[1:])
        now = np.maximum.accumulate(now - edit * one * start[1:], axis=1) + edit * one * start[1:]
        top = now.argmax(axis=1)
        value = now[np.arange(len(items)), top]
        better = value // one > best // one
        best[better], last[better] = value[better], top[better]
        above = np.concatenate([np.zeros((len(items), 1), np.int64), now], axis=1)
    return best // one / (MATCH * np.array([len(a) for a in items])), best % one, last


def align_whole_or_part(items: list[np.ndarray], passages: list[np.ndarray], min_score: float) -> tuple[np.ndarray, np.ndarray]:
    """What ``align`` returns, as rows of one array, and whether the passage repeats the item or a long part of it.

    A part is reported with its own, strict alignment, in which edits cost more.
    """
    result = np.array(align(items, passages))
    size = np.array([len(a) for a in items])
    found = result[0] >= min_score
    parts = np.flatnonzero(~found & (np.round(result[0] * size, 6) >= PART_WORDS))
    if len(parts):
        strict = np.array(align([items[i] for i in parts], [passages[i] for i in parts], STRICT_EDIT))
        long = np.round(strict[0] * size[parts], 6) >= PART_WORDS
        result[:, parts[long]], found[parts[long]] = strict[:, long], True
    return result, found


def _runs_of(rows: DataFrame, key: str) -> DataFrame:
    """``key, place, run`` for every run of seed length in the column ``text``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            text, first, runs = word_runs(plain_words(rows["text"]), SEED_WORDS)
            yield pa.RecordBatch.from_arrays([rows[0].take(pa.array(text)), pa.array(first), pa.array(runs.view(np.int64))], [key, "place", "run"])

    return rows.select(key, "text").mapInArrow(find, f"{key} {rows.schema[key].dataType.simpleString()}, place long, run long")


def _bitmap(runs: DataFrame):
    """A broadcast bitmap of the upper bits of ``run``; at most two MB."""
    places = runs.select(F.shiftrightunsigned("run", 64 - BITMAP_BITS).alias("place")).distinct().toArrow()["place"].to_numpy()
    bits = np.zeros(1 << BITMAP_BITS, bool)
    bits[places] = True
    return runs.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little"))


def _marked(bitmap: np.ndarray, runs: np.ndarray) -> np.ndarray:
    place = runs >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def choose_seeds(runs: DataFrame, texts: DataFrame, item_key: str) -> tuple[DataFrame, DataFrame]:
    """``item_key, run`` for the seeds of every item, and the frequent runs.

    A seed is a run that ``texts`` have, or :func:`_paired` two frequent ones.  The only run of an
    item is always a seed.  Runs that no text has can't lead to a copy.
    """
    wanted = _bitmap(runs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            found = word_runs(plain_words(rows["text"]), SEED_WORDS)[2]
            found, times = np.unique(found[_marked(wanted.value, found)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["run", "times"])

    counted = texts.select("text").mapInArrow(count, "run long, times long").groupBy("run").agg(F.sum("times").alias("times"))
    alone = F.count(F.lit(1)).over(Window.partitionBy(item_key)) == 1
    often = F.col("times") > max(FREQUENT_TIMES, FREQUENT_SHARE * texts.count())
    known = stored(runs.withColumn("_alone", alone).join(counted, "run").withColumn("_often", often & ~F.col("_alone")), "known-runs")
    frequent = known.where("_often")
    following = Window.partitionBy(item_key).orderBy("place").rowsBetween(1, PAIR_REACH)
    ahead = frequent.withColumn("_ahead", F.collect_list(F.struct("run", "place")).over(following))
    pairs = ahead.select(item_key, "place", "run", F.explode("_ahead").alias("next")).where(F.col("next.place") - F.col("place") <= PAIR_REACH)
    turned = F.shiftleft("next.run", 1).bitwiseOR(F.shiftrightunsigned("next.run", 63))
    paired = pairs.select(item_key, F.col("run").bitwiseXOR(turned).alias("run"))
    return known.where("not _often").select(item_key, "run").union(paired).distinct(), frequent.select("run")


def _paired(text: np.ndarray, first: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and seed of every two runs of a text that start at most ``PAIR_REACH`` words apart, once for each place."""
    found = []
    for n in range(1, PAIR_REACH + 1):
        a = np.flatnonzero((text[n:] == text[:-n]) & (first[n:] - first[:-n] <= PAIR_REACH))
        seed = runs[a] ^ (runs[a + n] << np.uint64(1) | runs[a + n] >> np.uint64(63))
        found += [(text[a], first[a], seed), (text[a], first[a + n], seed)]
    return tuple(np.concatenate(x) for x in zip(*found))


def find_seeds(batch: WordBatch, wanted: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and seed of what two bitmaps mark as seeds and as frequent runs, in the order of the texts."""
    text, first, runs = word_runs(batch, SEED_WORDS)
    often = _marked(frequent, runs)
    hits = [(text, first, runs), _paired(text[often], first[often], runs[often])]
    text, first, runs = (np.concatenate(x) for x in zip(*([column[_marked(wanted, hit[2])] for column in hit] for hit in hits)))
    order = np.lexsort((first, text))
    return text[order], first[order], runs[order]


def shared_stretches(batch: WordBatch, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where passages share runs with their items, and up to ``reach`` words around.

    The first half of the batch's texts are items and the second half their passages.  Returns
    the pair, the first word in the batch and the end of every stretch; shared runs that are
    more than ``reach`` words apart belong to different stretches.
    """
    pairs = (len(batch.starts) - 1) // 2
    text, first, runs = word_runs(batch, SEED_WORDS)
    of_pair = runs ^ ((text % max(1, pairs)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    hit = (text >= pairs) & np.isin(of_pair, of_pair[text < pairs])
    text, first = text[hit], first[hit]
    new = np.flatnonzero((np.diff(text, prepend=-1) > 0) | (np.diff(first, prepend=0) > reach))
    ends = np.append(new[1:], len(text)) - 1 if len(new) else new
    low = np.maximum(first[new] - reach, batch.starts[text[new]])
    high = np.minimum(first[ends] + reach + SEED_WORDS, batch.starts[text[new] + 1])
    return text[new] - pairs, low, high


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id", min_score: float = MIN_SCORE
) -> DataFrame:
    """``key, item_key, score, first_word, last_word`` for every passage that repeats an item or a long part of it.

    ``score`` is the alignment's score as a share of a perfect copy's.  It is at least
    ``min_score``, or less where a part of ``PART_WORDS`` words or more is repeated almost exactly.
    Word positions count from 0 and ignore punctuation.  Null texts hold nothing; items of fewer
    than three words can't be found.  Repeated rows of either table are reported again.
    """
    items = stored(benchmark.where("text is not null").select(F.monotonically_increasing_id().alias("_item"), F.col(item_key).alias("_item_key"), F.col("text").alias("_item_text")), "items")
    runs = stored(_runs_of(items.withColumnRenamed("_item_text", "text"), "_item"), "item-runs")
    reach = int(runs.groupBy("_item").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0) + SEED_WORDS
    texts = docs.where("text is not null").select(key, "text")
    seeds, frequent = choose_seeds(runs, texts, "_item")
    seeds = stored(seeds, "seeds")
    wanted, often = _bitmap(seeds), _bitmap(frequent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            batch = plain_words(rows["text"])
            text, first, found = find_seeds(batch, wanted.value, often.value)
            found = found.view(np.int64)
            new = np.flatnonzero((np.diff(text, prepend=-1) > 0) | (np.diff(first, prepend=0) > reach))
            ends = np.append(new[1:], len(text)) - 1 if len(new) else new
            low = np.maximum(first[new] - reach, batch.starts[text[new]])
            high = np.minimum(first[ends] + reach + SEED_WORDS, batch.starts[text[new] + 1])
            passages = [" ".join(batch.distinct.take(pa.array(batch.codes[a:b])).to_pylist()) for a, b in zip(low, high)]
            seeds_of = [np.unique(found[a : b + 1]) for a, b in zip(new, ends)]
            yield pa.RecordBatch.from_arrays(
                [rows[0].take(pa.array(text[new])), pa.array(low - batch.starts[text[new]]), pa.array(passages, pa.string()), pa.array(seeds_of, pa.list_(pa.int64()))],
                [key, "offset", "passage", "runs"],
            )

    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    found = texts.mapInArrow(cut, f"`{key}` {kind}, offset long, passage string, runs array<long>")
    passages = stored(found.withColumn("_passage", F.monotonically_increasing_id()), "passages")
    owners = passages.select(F.col("_passage").alias("_in"), F.explode("runs").alias("run")).join(seeds, "run").select("_in", "_item").distinct()
    pairs = owners.join(passages, F.col("_in") == F.col("_passage")).join(items, "_item").select(key, "offset", "passage", "_item_key", "_item_text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            batch = plain_words(pa.concat_arrays([rows["_item_text"].cast(pa.large_string()), rows["passage"].cast(pa.large_string())]))
            pair, low, high = shared_stretches(batch, reach)
            order = np.argsort(high - low, kind="stable")
            result, found = np.zeros((3, len(pair))), np.zeros(len(pair), bool)
            while len(order):
                some = order[-max(1, SLICE_CELLS // (high - low)[order[-1]]) :]
                words_of = [batch.codes[batch.starts[i] : batch.starts[i + 1]] for i in pair[some]]
                result[:, some], found[some] = align_whole_or_part(words_of, [batch.codes[a:b] for a, b in zip(low[some], high[some])], min_score)
                order = order[: -len(some)]
            offset = rows["offset"].to_numpy()[pair] + low - batch.starts[len(rows) + pair]
            kept = np.flatnonzero(found)
            row = pa.array(pair[kept])
            ends = [pa.array((offset + r.astype(np.int64))[kept]) for r in result[1:]]
            yield pa.RecordBatch.from_arrays([rows[0].take(row), rows["_item_key"].take(row), pa.array(result[0][kept]), *ends], [key, item_key, "score", "first_word", "last_word"])

    return pairs.mapInArrow(score, f"`{key}` {kind}, `{item_key}` {item_kind}, score double, first_word long, last_word long")
