"""Probability of texts by partial matching in a byte trie.

A text is a sequence of words and one end.  A word's first context is the text so far: words
that it has used already are likelier to come again.  Otherwise the word is spelled byte by
byte down a trie of all words of the training texts.  Every node keeps some probability for an
escape, by the number of different bytes seen there.  After an escape the rest of the word is
spelled from short contexts of five bytes and fewer, leaving out the bytes that the node has,
since those would not have needed the escape.

Training texts may come in groups, such as languages.  A text is then scored by the group that
suits it best, at the price of naming the group: its words count for more where that group uses
them more than others do.

The trie grows with the corpus and is never in one place.  Its words stand in order, and each
stretch of ``BRANCH_WORDS`` words is a branch of the root that one task builds, scores and
forgets.  Short contexts are counted exactly, in a table that is spread by the two bytes before
the last one; every branch gets from there what its own words need.  Texts are coded in blocks of a few MB that hold each of their distinct words once, so
a frequent word is looked up once per block and not once per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.storage import stored
from orderpulse.llm.words import contexts, slices, split_words

BLOCK_BYTES = 16_000_000
BRANCH_WORDS = 100_000
#: Longest run of bytes in the short contexts, and rows of them that are handled at a time.
SHORT = 6
CONTEXT_ROWS = 500_000
#: Weight of shorter contexts in a longer one, in words.
BLEND = 2.0
#: Weight of the trie against the words of the text so far, in words.
TRIE_WEIGHT = 1000.0
#: Tokens by which every group is taken to share a word as it shares the corpus.
GROUP_WEIGHT = 0.1
#: Tokens that a word counts for when the root is divided among branches.
WORD_SHARE = 0.001
#: A word's count in one group, as packed bytes.
USE = np.dtype([("group", "<u2"), ("n", "<u8")])


@dataclass
class ShortContexts:
    """Probabilities of bytes after up to ``SHORT - 1`` earlier ones, by ``keys`` in order."""

    keys: np.ndarray
    chances: np.ndarray

    def probability(self, keys: np.ndarray) -> np.ndarray:
        """Of the lowest byte of each key after those above it; all must be among ``self.keys``."""
        return self.chances[np.searchsorted(self.keys, keys)]


def count_contexts(words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of distinct words, in order, and how often the words with a count have them."""
    word, keys = contexts(words, SHORT)
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, counts[word] > 0, minlength=len(keys)).astype(np.int64)


def count_pairs(keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """``seen`` summed by the byte before the last one (row) and the last one (column)."""
    return np.bincount((keys & np.uint64(0xFFFF)).astype(np.int64), seen, minlength=1 << 16).reshape(256, 256)


def short_contexts(keys: np.ndarray, seen: np.ndarray, pairs: np.ndarray) -> ShortContexts:
    """Probability of the lowest byte of each key, every context blended with shorter ones.

    Keys may come again and ``seen`` then adds up.  ``pairs`` has the counts of all keys; of
    longer contexts, ``keys`` must hold all that share the two bytes before the last one.
    """
    keys, at = np.unique(keys, return_inverse=True)
    seen = np.bincount(at, seen, minlength=len(keys))
    before, last = ((keys >> np.uint64(shift) & np.uint64(0xFF)).astype(np.int64) for shift in (8, 0))
    result = (pairs.sum(axis=0)[last] + BLEND / 256) / (pairs.sum() + BLEND)
    result = (pairs[before, last] + BLEND * result) / (pairs.sum(axis=1)[before] + BLEND)

    def total(runs: np.ndarray, length: int) -> np.ndarray:
        at = np.unique(runs & np.uint64((1 << 8 * length) - 1), return_inverse=True)[1]
        return np.bincount(at, seen, minlength=1)[at]

    for k in range(2, SHORT):
        result = (total(keys, k + 1) + BLEND * result) / (total(keys >> np.uint64(8), k) + BLEND)
    return ShortContexts(keys, result)


def _escapes(total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """A node's class for escape estimation: by the size of its total and its number of bytes."""
    return 4 * np.log2(np.maximum(total, 1)).astype(np.int64) + np.minimum(np.log2(np.maximum(kinds, 1)).astype(np.int64), 3)


def spell(words: pa.Array, counts: np.ndarray, short: ShortContexts) -> np.ndarray:
    """Log10 probability of each word in the trie of these words; they stand in byte order.

    ``counts`` says how often the training texts have each word; 0 is a word to score only.
    How likely a node is left by an escape is learned from nodes of like size: each training
    word in turn is taken out, and escapes where no other word goes its way.
    """
    word, keys = contexts(words, SHORT)
    lower = short.probability(keys)
    size = np.bincount(word, minlength=len(words))
    first = np.cumsum(size) - size
    logs = np.concatenate([[0.0], np.cumsum(np.log10(lower))])
    levels, left, kept = [], np.zeros(256), np.zeros(256)
    live, node, depth = np.arange(len(words)), np.zeros(len(words), np.int64), 0
    while len(live):
        at = first[live] + depth
        byte = keys[at] & np.uint64(0xFF)
        new = np.concatenate([[True], (node[1:] != node[:-1]) | (byte[1:] != byte[:-1])])
        child, heads = np.cumsum(new) - 1, np.flatnonzero(new)
        below, parent = np.bincount(child, counts[live]), node[heads]
        total, kinds = np.bincount(parent, below), np.bincount(parent, below > 0)
        excluded = np.bincount(parent, np.where(below > 0, lower[at[heads]], 0.0))
        alone, shared = (below == 1) & (total[parent] > 1), below > 1
        left += np.bincount(_escapes(total - 1, kinds - 1)[parent[alone]], minlength=256)
        kept += np.bincount(_escapes(total - 1, kinds)[parent[shared]], below[shared], minlength=256)
        levels.append((live, at, node, below[child], total, kinds, excluded))
        stays = (below[child] > 0) & (depth + 1 < size[live])
        live, node, depth = live[stays], child[stays], depth + 1
        node = np.cumsum(np.concatenate([[0], node[1:] != node[:-1]])) if len(node) else node
    chance = (left + 0.5) / (left + kept + 1)
    result = np.zeros(len(words))
    for live, at, node, below, total, kinds, excluded in levels:
        escape = np.where(total > 0, chance[_escapes(total, kinds)], 1.0)
        seen, lost = below > 0, below == 0
        result[live[seen]] += np.log10((1 - escape[node[seen]]) * below[seen] / total[node[seen]])
        byte, rest = lower[at[lost]], logs[(first + size)[live[lost]]] - logs[at[lost] + 1]
        result[live[lost]] += np.log10(escape[node[lost]] * byte / np.maximum(1 - excluded[node[lost]], byte)) + rest
    return result


def adapted(trie: np.ndarray, codes: np.ndarray, text: np.ndarray, place: np.ndarray, weight: float = TRIE_WEIGHT) -> np.ndarray:
    """Log10 probability of every token, given how often its text has had the word before.

    ``trie`` has the trie's log10 probability of each token; ``place`` counts the tokens before.
    """
    pair = text * (int(codes.max(initial=0)) + 1) + codes
    order = np.argsort(pair, kind="stable")
    first = np.concatenate([[True], pair[order][1:] != pair[order][:-1]])
    run = np.arange(len(pair))
    before = np.empty(len(pair))
    before[order] = run - np.maximum.accumulate(np.where(first, run, 0))
    fresh = np.log10(weight) + trie
    return np.where(before > 0, np.log10(before + 10.0**fresh), fresh) - np.log10(place + weight)


def group_gains(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Log10 of how much likelier each word (row) is in each group (column) than in all together."""
    return np.log10((counts + GROUP_WEIGHT * shares) / ((counts.sum(axis=1, keepdims=True) + GROUP_WEIGHT) * shares))


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of texts as word codes, and rows of each block's words with their training counts.

    A word has a row for every group that uses it, the first of them marked ``lead``.
    """
    number = 0
    for rows in (part for batch in batches for part in slices(batch, "text", BLOCK_BYTES)):
        batch, groups = split_words(rows["text"]), rows["group"].dictionary_encode()
        end, kinds = len(batch.distinct), len(groups.dictionary)
        codes = np.insert(batch.codes, batch.starts[1:], end).astype(np.int32)
        sizes = np.diff(batch.starts) + 1
        learned = np.repeat(rows["learn"].to_numpy(zero_copy_only=False).astype(bool), sizes)
        group = np.repeat(groups.indices.to_numpy(), sizes)
        counts = np.bincount(codes[learned].astype(np.int64) * kinds + group[learned], minlength=(end + 1) * kinds).reshape(-1, kinds)
        counts_of = counts > 0
        counts_of[~counts_of.any(axis=1), 0] = True
        code, used_by = np.nonzero(counts_of)
        words = pa.concat_arrays([batch.distinct.cast(pa.string()), pa.array([""])]).take(pa.array(code))
        block = (rows["part"][0].as_py() << 32) + number
        number += 1
        offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(4 * sizes)]).astype(np.int32))
        coded = pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(codes)])
        texts = pa.table({"block": np.full(len(rows), block), "key": rows[0], "codes": coded})
        vocabulary = pa.table({
            "block": np.full(len(code), block), "code": code.astype(np.int32), "word": words, "lead": np.diff(code, prepend=-1) > 0,
            "group": groups.dictionary.take(pa.array(used_by)), "n": counts[code, used_by],
        })
        both = pa.concat_tables([texts, vocabulary], promote_options="default")
        yield from both.select(["block", "key", "codes", "code", "word", "lead", "group", "n"]).to_batches()


def _number_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``branch``, a number for every stretch of ``BRANCH_WORDS`` rows of a partition."""
    done, first = 0, TaskContext.get().partitionId() << 32
    for rows in batches:
        branch = first + (done + np.arange(len(rows))) // BRANCH_WORDS
        done += len(rows)
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(branch)], [*rows.schema.names, "branch"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum((count_pairs(*count_contexts(rows["word"], rows["n"].to_numpy())) for rows in batches), np.zeros((256, 256))).ravel()
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at].astype(np.int64))], ["pair", "n"])


def _grouped(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.Table]:
    """Rows in parts of ``size`` and more that never divide the neighbouring rows with one value of ``column``."""
    held: list[pa.RecordBatch] = []
    for rows in batches:
        held.append(rows)
        if sum(map(len, held)) >= size:
            values = rows[column].to_numpy()
            cut = int(np.flatnonzero(values != values[-1])[-1]) + 1 if values[0] != values[-1] else 0
            if cut:
                yield pa.Table.from_batches([*held[:-1], rows.slice(0, cut)])
                held = [rows.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def _contexts_of_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _grouped(batches, "branch", BRANCH_WORDS):
        branches = rows["branch"].to_numpy()
        for branch in np.unique(branches):
            part = rows.filter(pa.array(branches == branch))
            keys, seen = count_contexts(part["word"].combine_chunks(), part["n"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), branch)), pa.array(keys.view(np.int64)), pa.array(seen)], ["of", "key", "seen"])


def text_probability(docs: DataFrame, learn: Column, group: Column | None = None, key: str = "doc_id") -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Learns from the rows where ``learn`` is true.  A-Z is lower-cased and texts are split at
    ASCII white space; the end counts as a token.  ``score`` is the model's log10 probability of
    the text.  ``base_score`` is that of single words counted in the training texts, with half a
    count added to each; ``n_known`` tokens occur there and ``train_tokens`` is their number.
    ``group`` names the groups of training texts, at most a few hundred; it is never an input of
    a score.  A null text counts as empty and has only its end.  Repeated rows count and are
    scored again.
    """
    kind = docs.schema[key].dataType.simpleString()
    group = F.lit("") if group is None else F.coalesce(F.when(learn, group).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(key), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"), group.alias("group"), F.spark_partition_id().cast("long").alias("part")
    )
    coded = stored(rows.mapInArrow(_code, f"block long, key {kind}, codes binary, code int, word string, lead boolean, group string, n long"), "coded")
    words = coded.where("word is not null")
    # both groupings use the one exchange by word
    by_group = words.select("word", "group", "n").repartition("word").groupBy("word", "group").agg(F.sum("n").alias("n"))
    uses = F.collect_list(F.when(F.col("n") > 0, F.struct("group", "n")))
    counted = by_group.groupBy("word").agg(F.sum("n").alias("n"), uses.alias("uses"))
    ordered = counted.repartitionByRange("word").sortWithinPartitions("word")
    vocabulary = stored(ordered.mapInArrow(_number_branches, "word string, n long, uses array<struct<group:string,n:long>>, branch long"), "vocabulary")
    tokens, distinct, total_words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count(F.lit(1))).first()
    sizes = words.groupBy("group").agg(F.sum("n").alias("n")).where("n > 0").orderBy("group").toArrow()
    names, shares = sizes["group"].combine_chunks(), sizes["n"].to_numpy() / max(tokens, 1)
    counted_pairs = vocabulary.select("word", "n").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros((256, 256))
    pairs.ravel()[counted_pairs["pair"].to_numpy()] = counted_pairs["n"].to_numpy()

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches, "before", CONTEXT_ROWS):
            keys = rows["key"].to_numpy().view(np.uint64)
            chances = short_contexts(keys, rows["seen"].to_numpy(), pairs).probability(keys)
            yield from pa.table({"of": rows["of"], "key": rows["key"], "chance": chances.astype(np.float32)}).to_batches()

    needed = vocabulary.select("branch", "word", "n").mapInArrow(_contexts_of_branches, "of long, key long, seen long")
    by_context = needed.withColumn("before", F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))).repartition("before").sortWithinPartitions("before")
    chances = by_context.mapInArrow(estimate, "of long, key long, chance float")

    def score_branch(branch: pa.Table, short: pa.Table) -> pa.Table:
        branch = branch.take(pc.sort_indices(branch["word"].cast(pa.large_binary())))
        counts = branch["n"].to_numpy().astype(float)
        share = (counts.sum() + WORD_SHARE * len(counts)) / (tokens + WORD_SHARE * total_words)
        keys, at = np.unique(short["key"].to_numpy().view(np.uint64), return_index=True)
        known = ShortContexts(keys, short["chance"].to_numpy()[at].astype(float))
        logs = spell(branch["word"].combine_chunks(), counts, known) + np.log10(share)
        lists = branch["uses"].combine_chunks()
        uses = np.zeros(len(lists.flatten()), USE)
        uses["group"] = pc.index_in(lists.flatten().field("group"), names).to_numpy()
        uses["n"] = lists.flatten().field("n").to_numpy()
        sizes = USE.itemsize * pc.list_value_length(lists).to_numpy()
        offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        packed = pa.Array.from_buffers(pa.binary(), len(lists), [None, offsets, pa.py_buffer(uses.tobytes())])
        return pa.table({"word": branch["word"], "trie": logs, "uses": packed})

    def score_block(texts: pa.Table, words: pa.Table) -> pa.Table:
        code, packed = words["code"].to_numpy(), words["uses"].combine_chunks()
        trie, counts = np.zeros(len(words)), np.zeros((len(words), max(1, len(names))))
        trie[code] = words["trie"].to_numpy()
        uses = np.frombuffer(b"".join(packed.to_pylist()), USE)
        counts[np.repeat(code, pc.binary_length(packed).to_numpy() // USE.itemsize), uses["group"]] = uses["n"]
        column = texts["codes"].combine_chunks()
        sizes = pc.binary_length(column).to_numpy().astype(np.int64) // 4
        starts = np.cumsum(sizes) - sizes
        codes = np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64)
        text = np.repeat(np.arange(len(sizes)), sizes)
        price = np.zeros(len(sizes))
        logs, total = trie[codes], counts.sum(axis=1)
        if len(names):
            gains = group_gains(counts, shares)
            by_text = np.column_stack([np.add.reduceat(gain[codes], starts) for gain in gains.T]) + np.log10(shares)
            best = by_text.argmax(axis=1)
            price, logs = np.log10(shares)[best], logs + gains[codes, best[text]]
        logs = adapted(logs, codes, text, np.arange(len(codes)) - starts[text])
        base = np.log10((total + 0.5) / (tokens + 0.5 * (distinct + 1)))[codes]
        known, base, score = (np.add.reduceat(x, starts) for x in ((total > 0)[codes].astype(np.int64), base, logs))
        return pa.table([texts["key"], pa.array(sizes), pa.array(known), pa.array(np.full(len(sizes), tokens)), pa.array(base), pa.array(score + price)],
                        [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    branches = vocabulary.groupBy("branch").cogroup(chances.groupBy("of"))
    spelled = stored(branches.applyInArrow(score_branch, "word string, trie double, uses binary"), "spelled")
    looked_up = words.where("lead").select(F.col("block").alias("of"), "code", "word").join(spelled, "word").select("of", "code", "trie", "uses")
    texts = coded.where("codes is not null").select("block", "key", "codes")
    return texts.groupBy("block").cogroup(looked_up.groupBy("of")).applyInArrow(
        score_block, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
