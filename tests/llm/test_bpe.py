"""Byte-level BPE against the tiktoken library, round trips, appending and editing."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from orderpulse.llm import bpe
from orderpulse.llm.jobs import read_vocabulary

TEXTS = [
    "", " ", "Hello world", "don't we'll  I'm\n\n  there\t\tx ", "Größe über ÄÖÜ ß", "日本語のテキスト、です。", "a" * 300, "ab" * 200 + "é", "  　  x\x1c\x85y",
    "3.14159 2,718 x=1;y=2", "<|endoftext|> is plain text", "🙂🙃 emoji 👩‍👩‍👧", "été́ naïve", "\x00\x01", "https://example.org/a?b=c#d", "word " * 2000,
]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_documents_are_encoded_like_the_library_and_decoded_whole(spark, vocabulary, library):
    rows = [*enumerate(TEXTS), (None, None), (3, TEXTS[3])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, tokens int")
    found = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).collect()
    assert len(found) == len(rows)
    for r in found:
        text = "" if r.doc_id is None else TEXTS[r.doc_id]
        assert np.frombuffer(r.tokens, "<u4").tolist() == library.encode_ordinary(text)
        assert (r.n_tokens, r.decoded) == (len(r.tokens) // 4, text.encode())


def test_appending_and_replacing_give_the_encoding_of_the_whole(vocabulary, library):
    piece = bpe.Prefixes(vocabulary, b"inter")
    piece.append(b"nationalisation")
    assert piece.tokens() == library.encode_ordinary("internationalisation")
    piece.replace(5, 13, b"personal")
    assert piece.tokens() == library.encode_ordinary("interpersonalisation")


def test_long_pieces_are_encoded_in_blocks_like_the_library(vocabulary, library, monkeypatch):
    """Made-up texts without spaces: Chinese, Thai and Latin letters, and one letter repeated."""
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 300)
    draw = random.Random(3)
    letters = {"han": [chr(0x4E00 + i) for i in range(3000)], "thai": [chr(0x0E01 + i) for i in range(46)], "latin": list("etaoinshrdlu")}
    texts = ["".join(draw.choices(some, k=size)) for some in letters.values() for size in (40, 700, 9000)] + ["a" * 5000, "的" * 3000]
    tokens, counts = bpe.encode(texts, vocabulary)
    expected = [library.encode_ordinary(text) for text in texts]
    assert counts.tolist() == [len(x) for x in expected] and tokens.tolist() == [t for x in expected for t in x]
