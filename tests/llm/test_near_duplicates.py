"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from orderpulse.llm import near_duplicates as nd


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a: str | None, b: str | None) -> bool:
    if (a or "") == (b or ""):
        return True
    x, y = shingles(a), shingles(b)
    return bool(x | y) and len(x & y) >= 0.8 * len(x | y)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: edited copies of a few originals, equal texts, and odd rows."""
    draw = random.Random(5)
    rows: list[tuple[int | None, str | None]] = []
    for _ in range(12):
        original = [f"w{draw.randrange(400)}" for _ in range(draw.choice([30, 80, 200]))]
        for edits in (0, 0, 1, 2, 4, 12):
            words = list(original)
            for _ in range(edits):
                words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    odd = [None, "", " ", "one two", "One  two", "one two", "the last one of five", "x " * 3000]
    rows += [(len(rows) + i, text) for i, text in enumerate(odd)]
    return [*rows, rows[0], (None, "a row that has no id but is long enough")]


def test_links_and_classes_equal_a_comparison_of_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, links string")
    found = nd.near_duplicates(docs).collect()
    assert len(found) == len(texts)
    links = [sum(similar(a, b) for _, b in texts) - 1 for _, a in texts]
    assert sorted((r.doc_id, r.links) for r in found if r.doc_id is not None) == sorted((i, n) for (i, _), n in zip(texts, links) if i is not None)

    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, (_, b) in enumerate(texts) if similar(a, b)) for _, a in texts]
    classes = {r.doc_id: r.class_id for r in found}
    assert all(classes[i] == texts[g][0] for (i, _), g in zip(texts, group) if i is not None)


def test_a_large_branch_is_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(nd, "CHUNK_TEXTS", 7)
    rows = [(i, " ".join(f"w{k}" for k in range(100)) + f" end{i}") for i in range(40)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.links, r.near_texts) for r in found} == {(0, 39, 39)}


def test_an_empty_table_gives_no_rows(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similarities_are_exact():
    texts = ["a b c d e f g", "a b c d e f h", "a b c d e f g", ""]
    assert nd.similarities(pa.array(texts)).round(6).tolist()[0] == [1.0, 0.5, 1.0, 0.0]


def test_prefixes_are_shortened_until_the_recall_is_reached():
    length = nd.prefix_length(0.8)
    missed = [(1 - 0.8**k) ** nd.TREES for k in (length, length + 1)]
    assert missed[0] <= 1 - nd.RECALL < missed[1]


@pytest.mark.parametrize("first, letters", [(0x4E00, 3000), (0x0E01, 40)])
def test_scripts_without_spaces(spark, first, letters):
    """Made-up Chinese and Thai texts: a copy with one other letter is linked, an unrelated text is not."""
    draw = random.Random(2)
    text, other = ("".join(chr(first + draw.randrange(letters)) for _ in range(400)) for _ in range(2))
    rows = [(1, text), (2, text[:200] + "x" + text[201:]), (3, other)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id) for r in found} == {(1, 1), (2, 1), (3, 3)}
