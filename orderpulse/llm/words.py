"""Words of a column of texts, and the byte contexts inside words.

Texts are handled one Arrow batch at a time.  A batch is split into words once and
every distinct word gets a code, so models score each distinct word once and look the
score up for its repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
#: Bytes of text whose words are handled at a time; arrays with a row per word take many times that.
SLICE_BYTES = 4_000_000


@dataclass
class WordBatch:
    """``distinct`` words, the ``codes`` of all words in order, and each text's first word.

    Text ``i`` has the words ``codes[starts[i]:starts[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def text_of_word(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per word over each text."""
        total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return total[self.starts[1:]] - total[self.starts[:-1]]


def split_words(texts: pa.Array | pa.ChunkedArray) -> WordBatch:
    """Split texts at ASCII white space after lower-casing A-Z; a null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.offset:  # Arrow lower-cases the wrong bytes of a slice that was cast
        texts = texts.take(pa.array(np.arange(len(texts))))
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    words, bounds = lists.flatten(), lists.offsets.to_numpy()
    bounds = bounds - bounds[0]
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(filled)])[bounds]
    coded = words.filter(pa.array(filled)).dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    return WordBatch(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), starts)


def slices(rows: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes in ``column`` each, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(rows[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // size
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(rows)]):
        yield rows.slice(a, b - a)


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """A column of texts in parts of bounded size."""
    for rows in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        yield rows["text"]


def contexts(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every word, and the space that ends it, with the bytes before it.

    Returns the word's index and a key: the byte in the lowest 8 bits and up to
    ``order - 1`` earlier bytes above it.  The space before the word counts as its first
    context byte and nothing before that space is used, so a key depends on the word alone.
    ``order`` is at most 8.
    """
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = words.cast(pa.large_binary())
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    joined = b" " + b" ".join(words.to_pylist()) + b" "
    data = np.frombuffer(joined, np.uint8)
    ends = np.cumsum(sizes)
    word = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(1, len(data))
    since = at - np.repeat(ends - sizes, sizes)
    keys = data[1:].astype(np.uint64)
    for back in range(1, order):
        earlier = np.zeros(len(at), np.uint64)
        earlier[back - 1:] = data[: len(at) - back + 1]
        earlier[since < back] = 0
        keys |= earlier << np.uint64(8 * back)
    return word, keys


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLANKED = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


#: Scripts whose words follow each other without spaces.
_UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
_UNSPACED_LETTER = "([" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS) + "])"


def letters_apart(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Texts with spaces around each letter of a script that is written without spaces, so that it is a word."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    found = pc.match_substring_regex(texts, _UNSPACED_LETTER)
    if not pc.any(found).as_py():
        return texts
    return pc.replace_substring_regex(texts, _UNSPACED_LETTER, r" \1 ")


def without_punctuation(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Texts with every ASCII punctuation mark replaced by a space; null stays null."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    valid, offsets, data = texts.buffers()
    return pa.Array.from_buffers(pa.large_string(), len(texts), [valid, offsets, pa.py_buffer((data or b"") and data.to_pybytes().translate(_BLANKED))], offset=texts.offset)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words):
        return np.zeros(0, np.uint64)
    words = words.cast(pa.large_binary())
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    starts = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(int(sizes.max()), _STEP), dtype=np.uint64)
    at = np.arange(len(data)) - np.repeat(starts, sizes)
    return _mixed(np.add.reduceat((data + np.uint64(1)) * powers[at], starts))


def word_runs(batch: WordBatch, size: int, whole_short_texts: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words: its text, the position of its first word in the batch, a 64-bit hash.

    With ``whole_short_texts`` a text of fewer words, but at least one, has one run of all its words.
    """
    hashes, text = word_hashes(batch.distinct)[batch.codes], batch.text_of_word()
    found = []
    for words in range(1 if whole_short_texts else size, size + 1):
        if words == size:
            first = np.arange(max(0, len(hashes) - size + 1))
            first = first[text[first] == text[first + size - 1]]
        else:
            first = batch.starts[:-1][np.diff(batch.starts) == words]
        run = hashes[first]
        for k in range(1, words):
            run = run * _STEP + hashes[first + k]
        found.append((text[first], first, _mixed(run)))
    texts, firsts, runs = (np.concatenate(x) for x in zip(*found))
    return texts, firsts, runs
