"""Words of a batch of texts as one array of bytes, for work on runs of consecutive words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = 0x20
#: Bytes of words between ASCII white space.
UNSPACED = np.ones(256, bool)
UNSPACED[[*range(0x09, 0x0E), SPACE]] = False


@dataclass
class Words:
    """The words of all texts in ``data``, each followed by one space.

    Word ``i`` has ``size[i]`` bytes from ``at[i]``; text ``t`` has the words ``first[t]`` to
    ``first[t + 1]``.
    """

    data: np.ndarray
    at: np.ndarray
    size: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first byte and end of every run of ``length`` consecutive words of a text."""
        text = self.text_of_word()
        start = np.arange(max(0, len(text) - length + 1))
        start = start[text[start] == text[start + length - 1]]
        last = start + length - 1
        return text[start], self.at[start], self.at[last] + self.size[last]

    def cut(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """The bytes from each ``start`` to its ``end``; the ranges may overlap."""
        offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
        index = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
        return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[index])])


def read_words(texts: pa.Array, word_bytes: np.ndarray = UNSPACED, lower: bool = True) -> Words:
    """Maximal runs of ``word_bytes`` (a mark for each of the 256 bytes), with A-Z lower-cased if asked.

    A null text has no words.
    """
    texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
    joined = b" ".join([*texts, b""])
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8).copy()
    inside = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    data[end], inside[end] = SPACE, True
    size = end - start
    return Words(data[inside], np.cumsum(size + 1) - size - 1, size, np.searchsorted(start, bounds))
