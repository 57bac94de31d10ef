"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a piece of text exactly one token can come last in the prefix's encoding:
the one that is compatible with the last token of the prefix before it.  Two tokens are
compatible when merging by rank would never join them across their border.  Storing the last
token of each prefix gives the encoding by walking back from the end, lets text be appended
without looking at earlier bytes again, and lets an edit keep every prefix before it.

Pieces are encoded many at once, byte by byte in step.  Long ones are cut into blocks for that, which
start a little early to pick up the tokens that the block before them ends with.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from orderpulse.llm.words import slices

BLANKS = r"\t-\r \x85\xa0  -     　"
PIECE = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANKS}\p{{L}}\p{{N}}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
#: Stretches whose pieces don't depend on their neighbours: a word with the space before it, or other blanks.
STRETCH = re.compile(rf" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]")
IN_STEP_BYTES = 48
BLOCK_BYTES = 256
#: Fewer blocks than this are encoded one after the other, which is then faster.
LEAST_BLOCKS = 32
#: Prefixes whose tokens are held at a time while blocks are encoded in step.
PREFIXES_AT_ONCE = 4_000_000
SLICE_BYTES = 8_000_000
NEVER = 1 << 40
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of runs that begin at ``starts``, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


@dataclass
class _Lookup:
    """Values by 64-bit keys; unknown keys give ``missing``."""

    keys: np.ndarray
    values: np.ndarray
    missing: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, missing: int) -> _Lookup:
        """An open table with at least four places for each key."""
        bits = max(4, int(np.ceil(np.log2(4 * len(keys) + 1))))
        table = cls(np.full(1 << bits, ~np.uint64(0)), np.full(1 << bits, missing, np.int64), missing)
        at, left = table._place(keys), np.arange(len(keys))
        while len(left):
            free = left[table.values[at[left]] == missing]
            _, first = np.unique(at[free], return_index=True)
            put = free[first]
            table.keys[at[put]], table.values[at[put]] = keys[put], values[put]
            left = np.setdiff1d(left, put, assume_unique=True)
            at[left] = (at[left] + 1) & (len(table.keys) - 1)
        return table

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - (len(self.keys) - 1).bit_length())).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        at = self._place(keys)
        result = np.where(self.keys[at] == keys, self.values[at], self.missing)
        left = np.flatnonzero((self.keys[at] != keys) & (self.values[at] != self.missing))
        while len(left):
            at[left] = (at[left] + 1) & (len(self.keys) - 1)
            here = at[left]
            same = self.keys[here] == keys[left]
            result[left[same]] = self.values[here[same]]
            left = left[~same & (self.values[here] != self.missing)]
        return result


class Vocabulary:
    """Tokens by rank, as read from a rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.halves = np.full((len(self.tokens), 2), -1, np.int64)
        self.usable = np.zeros(len(self.tokens), bool)
        pairs = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            self.usable[rank] = len(token) == 1
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.pair_ranks = _Lookup.of(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs)), NEVER)
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1:
                halves = self._last_merge(token, rank)
                if halves:
                    self.halves[rank], self.usable[rank] = halves, True
        hashes = _hashes(self.tokens)
        kept = np.array([bool(t) for t in self.tokens])
        self.by_hash = _Lookup.of(hashes[kept], np.flatnonzero(kept), -1)
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        self.lengths = sorted({len(t) for t, ok in zip(self.tokens, self.usable) if ok})

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token})

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens that are merged last into this one; none if merging never makes it."""
        parts = [self.ranks[token[i : i + 1]] for i in range(len(token))]
        while len(parts) > 2:
            merges = [self.pairs.get(a << 32 | b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(merges)
            if best >= rank:
                return None
            at = merges.index(best)
            parts[at : at + 2] = [best]
        return tuple(parts) if self.pairs.get(parts[0] << 32 | parts[1]) == rank else None

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging by rank keeps each pair of neighbours apart.

        Merges are undone on the side that was merged last, down to single bytes.  Whatever stood
        at the border in the meantime must not have had a merge that came first.
        """
        left, right, good = left.copy(), right.copy(), np.ones(len(left), bool)
        until, live = np.full(len(left), NEVER), np.arange(len(left))
        while len(live):
            a, b = left[live], right[live]
            stays = self.pair_ranks.get((a << 32 | b).astype(np.uint64)) >= until[live]
            good[live[~stays]] = False
            made_a, made_b = np.where(self.halves[a, 0] < 0, -1, a), np.where(self.halves[b, 0] < 0, -1, b)
            undo_a, undo_b = stays & (made_a > made_b), stays & (made_a <= made_b) & (made_b >= 0)
            until[live[undo_a]], left[live[undo_a]] = a[undo_a], self.halves[a[undo_a], 1]
            until[live[undo_b]], right[live[undo_b]] = b[undo_b] + 1, self.halves[b[undo_b], 0]
            live = live[undo_a | undo_b]
        return good

    @cached_property
    def _compatible_pairs(self) -> dict[int, bool]:
        return {}

    def follows(self, left: int, right: int) -> bool:
        """``compatible`` for one pair; answers are remembered, up to a million of them."""
        known = self._compatible_pairs
        pair = left << 32 | right
        if pair not in known:
            if len(known) >= 1_000_000:
                known.clear()
            known[pair] = bool(self.compatible(np.array([left]), np.array([right]))[0])
        return known[pair]


def _hashes(tokens: list[bytes]) -> np.ndarray:
    """Polynomial hash of each byte string, the same as ``_prefix_hashes`` gives for slices."""
    result = np.zeros(len(tokens), np.uint64)
    for i, token in enumerate(tokens):
        value = 0
        for byte in token:
            value = (value * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
        result[i] = value
    return result


class Prefixes:
    """The last token of every prefix of one piece, for appending and editing.

    ``last`` has those of ``data`` if they are known already.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"", last: list[int] | None = None):
        self.vocabulary, self.data, self.last = vocabulary, b"" if last is None else data, last or []
        if last is None:
            self.append(data)

    def append(self, data: bytes) -> None:
        """Extend the piece; earlier prefixes stay as they are."""
        v, first = self.vocabulary, len(self.data)
        self.data += data
        for end in range(first + 1, len(self.data) + 1):
            for size in reversed(v.lengths):
                token = v.ranks.get(self.data[end - size : end]) if size <= end else None
                if token is not None and v.usable[token] and (size == end or v.follows(self.last[end - size - 1], token)):
                    self.last.append(token)
                    break

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Exchange some bytes; prefixes that end before them are kept."""
        rest = data + self.data[stop:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(rest)

    def tokens(self) -> list[int]:
        whole = self.vocabulary.ranks.get(self.data)
        if whole is not None:
            return [whole]
        result, end = [], len(self.data)
        while end:
            result.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[result[-1]])
        return result[::-1]


def _last_tokens(data: np.ndarray, starts: np.ndarray, size: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The last token of every prefix of some stretches of ``data``, and for whole stretches, their own token or -1.

    Stretches come with the longest first; row ``n`` of the result has the prefixes of ``n`` bytes.
    """
    longest = int(size[0]) if len(size) else 0
    hashes = np.zeros((longest + 1, len(size)), np.uint64)
    last = np.zeros((longest + 1, len(size)), np.int64)
    power = np.ones(longest + 1, np.uint64)
    for k in range(1, longest + 1):
        power[k : k + 1] = power[k - 1 : k] * _BASE
    for end in range(1, longest + 1):
        live = int(np.searchsorted(-size, -end, side="right"))
        hashes[end, :live] = hashes[end - 1, :live] * _BASE + data[starts[:live] + end - 1] + np.uint64(1)
        open_ = np.arange(live)
        for length in (n for n in reversed(v.lengths) if n <= end):
            token = v.by_hash.get(hashes[end, open_] - hashes[end - length, open_] * power[length])
            fits = (token >= 0) & v.usable[token]
            if length < end:
                near = np.flatnonzero(fits)
                fits[near] = v.compatible(last[end - length, open_[near]], token[near])
            last[end, open_[fits]] = token[fits]
            open_ = open_[~fits]
            if not len(open_):
                break
    return last, v.by_hash.get(hashes[size, np.arange(len(size))])


def _encode_in_step(pieces: pa.Array, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of many short pieces, and how many each has."""
    sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(-sizes, kind="stable")
    size = sizes[order]
    data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    last, whole = _last_tokens(data, (np.cumsum(sizes) - sizes)[order], size, v)
    last[size[whole >= 0], np.flatnonzero(whole >= 0)] = whole[whole >= 0]
    end, live = size.copy(), np.flatnonzero(size > 0)
    found = []
    while len(live):
        token = last[end[live], live]
        found.append((live, token))
        end[live] -= v.sizes[token]
        live = live[end[live] > 0]
    counts = np.zeros(len(size), np.int64)
    for live, _ in found:
        counts[live] += 1
    result = np.zeros(len(sizes), np.int64)
    result[order] = counts
    stops = np.cumsum(result)[order]
    tokens = np.zeros(int(counts.sum()), np.int64)
    for back, (live, token) in enumerate(found, 1):
        tokens[stops[live] - back] = token
    return tokens, result


def _encode_long(pieces: list[bytes], v: Vocabulary) -> list[list[int]]:
    """Tokens of long pieces.

    A block starts early, as if the piece began there.  If it then has the same last tokens as the block
    before it, over as many bytes as the longest token has, all its later ones are right too.  Pieces with
    blocks that don't agree, such as one letter repeated, are encoded from start to end.
    """
    reach = v.lengths[-1]
    block = max(BLOCK_BYTES, reach)
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    blocks = -(-sizes // block)
    if blocks.sum() < LEAST_BLOCKS:
        return [Prefixes(v, piece).tokens() for piece in pieces]
    data, firsts = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes
    piece, nth = np.repeat(np.arange(len(pieces)), blocks), _ragged(np.zeros(len(pieces), np.int64), blocks)
    own, stop = firsts[piece] + nth * block, firsts[piece] + np.minimum((nth + 1) * block, sizes[piece])
    start = np.where(nth > 0, own - 2 * reach, own)
    last, before = np.zeros(len(data), np.int64), np.zeros((len(piece), reach), np.int64)
    order = np.argsort(start - stop, kind="stable")
    while len(order):
        count = max(1, PREFIXES_AT_ONCE // int((stop - start)[order[0]]))
        now, order = order[:count], order[count:]
        found, _ = _last_tokens(data, start[now], (stop - start)[now], v)
        at, column = _ragged(own[now], (stop - own)[now]), np.repeat(np.arange(len(now)), (stop - own)[now])
        last[at] = found[at - start[now][column] + 1, column]
        later = np.flatnonzero(nth[now] > 0)
        before[now[later]] = found[reach + 1 : 2 * reach + 1, later].T
    later = np.flatnonzero(nth > 0)
    differ = (last[own[later, None] + np.arange(-reach, 0)] != before[later]).any(axis=1)
    restart = set(piece[later[differ]].tolist())
    result = []
    for i, (text, first) in enumerate(zip(pieces, firsts)):
        known = None if i in restart else last[first : first + len(text)].tolist()
        result.append(Prefixes(v, text, known).tokens())
    return result


def _encode_pieces(pieces: pa.Array, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of distinct pieces, and how many each has."""
    pieces = pieces.cast(pa.large_binary())
    short = pc.less_equal(pc.binary_length(pieces), IN_STEP_BYTES).to_numpy(zero_copy_only=False)
    tokens, counts = _encode_in_step(pieces.filter(pa.array(short)), v)
    if short.all():
        return tokens, counts
    longer = _encode_long(pieces.filter(pa.array(~short)).to_pylist(), v)
    total = np.zeros(len(pieces), np.int64)
    total[short], total[~short] = counts, [len(x) for x in longer]
    result, starts = np.zeros(int(total.sum()), np.int64), np.cumsum(total) - total
    result[_ragged(starts[short], total[short])] = tokens
    result[_ragged(starts[~short], total[~short])] = np.concatenate(longer)
    return result, total


def _distinct(strings: list[str]) -> tuple[pa.Array, np.ndarray]:
    coded = pa.array(strings, pa.large_string()).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)


def encode(texts: list[str], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts in one array, and how many each text has."""
    pattern = regex.compile(PIECE)
    found = [STRETCH.findall(text) for text in texts]
    stretches, codes = _distinct([s for parts in found for s in parts])
    split = [pattern.findall(s) for s in stretches.to_pylist()]
    pieces, piece_codes = _distinct([p for parts in split for p in parts])
    tokens, counts = _encode_pieces(pieces, v)
    starts = np.cumsum(counts) - counts
    # tokens of each distinct stretch, then of each text
    pieces_of = np.array([len(parts) for parts in split], np.int64)
    own = counts[piece_codes]
    tokens = tokens[_ragged(starts[piece_codes], own)]
    bounds = _bounds(own)[_bounds(pieces_of)]
    sizes = np.diff(bounds)[codes]
    bounds_of_text = _bounds(sizes)[_bounds(np.array([len(parts) for parts in found], np.int64))]
    return tokens[_ragged(bounds[:-1][codes], sizes)], np.diff(bounds_of_text)


def decode(tokens: np.ndarray, v: Vocabulary) -> np.ndarray:
    """The bytes that tokens stand for."""
    data = np.frombuffer(b"".join(v.tokens), np.uint8)
    sizes = v.sizes[tokens]
    return data[_ragged((np.cumsum(v.sizes) - v.sizes)[tokens], sizes)]


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(_bounds(sizes).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(np.ascontiguousarray(data))])


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id") -> DataFrame:
    """``key, n_tokens, tokens`` for every row of ``docs``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.  No special tokens are
    added or recognised.  A null text counts as empty and has no tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            tokens, counts = encode([text or "" for text in rows["text"].to_pylist()], sent.value)
            yield pa.RecordBatch.from_arrays([rows[0], pa.array(counts), _binary(tokens.astype("<u4").view(np.uint8), 4 * counts)], [key, "n_tokens", "tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(run, f"{key} {kind}, n_tokens long, tokens binary")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes of each row's ``tokens``."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch, "tokens", SLICE_BYTES)):
            v, column = sent.value, pc.fill_null(rows["tokens"], b"")
            counts = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 4
            tokens = np.frombuffer(b"".join(column.to_pylist()), "<u4").astype(np.int64)
            bytes_to = _bounds(v.sizes[tokens])[_bounds(counts)]
            yield rows.append_column("decoded", _binary(decode(tokens, v), np.diff(bytes_to)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
