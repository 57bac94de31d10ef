"""Benchmark passages in documents: exact, edited, and documents that have none."""

from __future__ import annotations

import random

import numpy as np

from orderpulse.llm import decontamination
from orderpulse.llm.decontamination import align, benchmark_passages


def words(draw: random.Random, count: int) -> list[str]:
    return [f"w{int(draw.paretovariate(0.6)) % 3000}" for _ in range(count)]


def test_exact_and_edited_passages_are_found_and_clean_documents_are_not(spark):
    """Documents are made up: some hold an item as it is, some with every fifth word replaced."""
    draw = random.Random(3)
    items = [(i, " ".join(words(draw, 40))) for i in range(10)]
    rows, expected = [], set()
    for doc in range(120):
        text = words(draw, 150)
        if doc % 4 < 2:
            item = items[doc % 10][1].split()
            if doc % 4 == 1:
                item[2::5] = [f"new{k}" for k in item[2::5]]
            text[60:60] = item
            expected.add((doc, doc % 10))
        rows.append((doc, ", ".join(text[:70]).title() + " " + " ".join(text[70:])))
    docs = spark.createDataFrame([*rows, (500, None), (501, ""), (None, "no id")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (77, None), (78, ""), (79, "too short")], "item_id long, text string")
    found = benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    exact = [r for r in found if r.doc_id % 4 == 0]
    assert all((r.score, r.first_word, r.last_word) == (1.0, 60, 99) for r in exact)


def test_edited_copies_of_rare_words_are_found(spark):
    """Made-up copies keep three to five words of an item between replaced ones; no other text has its words."""
    items = [(i, " ".join(f"i{i}w{k}" for k in range(40))) for i in range(12)]
    rows = []
    for i, text in items:
        copy = text.split()
        copy[i % 3 :: 4 + i % 3] = [f"new{i}x{k}" for k in range(len(copy[i % 3 :: 4 + i % 3]))]
        rows.append((i, " ".join([f"before{k}" for k in range(50)] + copy + [f"after{k}" for k in range(50)])))
    found = benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(12)]


def test_long_parts_of_items_are_found_and_short_ones_are_not(spark):
    """Made-up texts repeat 25 of 59 words, 200 of 500 with one replaced, and 8 of 59."""
    short, long = [f"s{k}" for k in range(59)], [f"l{k}" for k in range(500)]
    around = [f"x{k}" for k in range(30)]
    edited = [*long[100:180], "new", *long[181:300]]
    rows = [(i, " ".join(around + part + around[::-1])) for i, part in enumerate([short[20:45], edited, short[20:28]])]
    items = spark.createDataFrame([(0, " ".join(short)), (1, " ".join(long))], "item_id long, text string")
    found = benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.last_word) for r in found) == [(0, 0, 30, 54), (1, 1, 30, 229)]


def test_two_copies_are_reported_apart_whatever_stands_between(spark):
    """The made-up text between the copies repeats runs of another item."""
    item, other = " ".join(f"a{k}" for k in range(20)), " ".join(f"b{k}" for k in range(20))
    between = " ".join(f"b{k} b{k + 1} b{k + 2} x{k} y{k} z{k} v{k} w{k}" for k in range(0, 18, 2))
    docs = spark.createDataFrame([(1, f"{item} {between} {item}")], "doc_id long, text string")
    found = benchmark_passages(docs, spark.createDataFrame([(1, item), (2, other)], "item_id long, text string")).where("item_id = 1").collect()
    assert sorted((r.first_word, r.last_word) for r in found) == [(0, 19), (92, 111)]


def test_empty_tables_have_no_passages(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert benchmark_passages(none, items).count() == 0
    assert benchmark_passages(spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), items.limit(0)).count() == 0


def smith_waterman(a: list[int], b: list[int]) -> int:
    best, above = 0, [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, above[j] + (2 if x == y else -1), above[j + 1] - 1, row[j] - 1))
        best, above = max(best, *row), row
    return best


def test_alignment_scores_equal_a_cell_by_cell_alignment():
    draw = np.random.default_rng(2)
    items = [draw.integers(0, 4, draw.integers(1, 12)) for _ in range(60)]
    passages = [draw.integers(0, 4, draw.integers(1, 20)) for _ in range(60)]
    scores, _, _ = align(items, passages)
    assert [round(s * 2 * len(a)) for s, a in zip(scores, items)] == [smith_waterman(list(a), list(b)) for a, b in zip(items, passages)]


def test_copies_that_keep_only_frequent_runs_are_found(spark, monkeypatch):
    """Every run of the made-up items is frequent; in the copies every fifth word is replaced."""
    monkeypatch.setattr(decontamination, "FREQUENT_TIMES", 3)
    draw = random.Random(6)
    phrases = [" ".join(f"p{n}w{k}" for k in range(4)) for n in range(30)]
    items = [(i, " ".join(draw.sample(phrases, 10))) for i in range(8)]
    rows, expected = [(i, " ".join(f"x{draw.randrange(10**6)} {p}" for p in draw.sample(phrases, 3))) for i in range(200)], set()
    for i, text in items:
        copy = text.split()
        copy[4::5] = [f"new{k}" for k in range(len(copy[4::5]))]
        rows.append((1000 + i, " ".join(copy)))
        expected.add((1000 + i, i))
    found = benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id >= 1000} == expected
    assert not {r.doc_id for r in found if r.doc_id < 1000}


def test_an_item_in_a_script_without_spaces_is_found(spark):
    """Made-up Thai and Chinese texts, with one letter of the item changed."""
    draw = random.Random(4)
    text = lambda first, letters, size: "".join(chr(first + draw.randrange(letters)) for _ in range(size))
    items = [(0, text(0x0E01, 40, 60)), (1, text(0x4E00, 2000, 60))]
    rows = [(i, text(0x0E01, 40, 50) + item[:30] + "x" + item[31:] + text(0x4E00, 2000, 50)) for i, item in items] + [(2, text(0x4E00, 2000, 200))]
    found = benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}
