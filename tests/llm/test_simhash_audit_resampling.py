"""SimHash groups, the filter audit and resampling against direct, row-by-row versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from orderpulse.llm import filter_audit, resampling, simhash

DOCS = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None, str | None, str]]:
    """Made-up documents: texts with copies and small edits, and odd rows."""
    draw = random.Random(3)
    found = []
    for _ in range(25):
        words = [draw.choice(["One", "two", "three", "été", "中文", "x1", "a-b"]) + str(draw.randrange(150)) for _ in range(draw.choice([5, 60, 260]))]
        for edits in (0, 0, 1, 3):
            text = list(words)
            for _ in range(edits):
                text[draw.randrange(len(text))] = "NEW" * draw.randrange(9)
            found.append((len(found), " ".join(text), draw.choice(["en", "fr", None]), "x"))
    odd = [None, "", " \t\n", "one", "One ", "one two", "$5 off", "word " * 5000, "é" * 4000, "A" * 300 + " b"]
    found += [(len(found) + i, text, "en", "x") for i, text in enumerate(odd)]
    return [*found, found[0], (None, "no id", "fr", "x"), (None, found[1][1], "fr", "x")]


def simhash_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: list[int], ids: list[int | None]) -> list[int | None]:
    group = list(range(len(prints)))
    for _ in prints:
        after = [min(group[j] for j, other in enumerate(prints) if (own ^ other).bit_count() <= 2) for own in prints]
        if after == group:
            break
        group = after
    known = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    return [known[g] for g in group]


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark, rows):
    prints = [simhash_of(text) for _, text, *_ in rows]
    expected = [(i, f"{p:016x}", c) for (i, *_), p, c in zip(rows, prints, smallest_reachable(prints, [r[0] for r in rows]))]
    got = [tuple(r) for r in simhash.simhash_groups(spark.createDataFrame(rows, DOCS)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("crowded", [False, True])
def test_every_close_pair_of_fingerprints_is_found(spark, crowded):
    draw = random.Random(9)
    fixed = (1 << 40) - 1 if crowded else 0  # many fingerprints that agree in 40 bits
    prints = {draw.getrandbits(64) | fixed for _ in range(300)}
    for value in list(prints)[:150]:
        for flips in (1, 2, 3):
            prints.add(value ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_limits_cover_the_difference_and_cost_least():
    draw = np.random.default_rng(1)
    costs = [np.concatenate([np.zeros((1, 50)), np.cumsum(draw.random((3, 50)), axis=0)]) for _ in range(3)]
    limits, cost = simhash.allocate(costs)
    assert ((limits + 1).sum(axis=0) == 3).all()
    every = [(a, b, 3 - a - b) for a in range(4) for b in range(4 - a)]
    assert np.allclose(cost, np.min([sum(costs[i][u] for i, u in enumerate(units)) for units in every], axis=0))


def fails_of(rows) -> list[set[str]]:
    found = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = i is not None and any(j is not None and j < i and (other or "") == text for j, other, *_ in rows)
        tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text), copy]
        found.append({name for name, fails in zip("ABCDE", tests) if fails})
    return found


def test_filter_audit_equals_applying_the_filters_in_every_order(spark, rows):
    labels = [(i, i % 3 == 0 or None, i % 5 == 0) for i in range(60)] + [(None, True, True), (3, False, False)]
    labels = [(i, None if q is None else int(q), int(t)) for i, q, t in labels]
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    fails = fails_of(rows)
    expected = []
    for part in {lang or "" for _, _, lang, _ in rows}:
        own = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        found, by_filter = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone, before = [d for d in left if name in d[1]], len(left)
                left = [d for d in left if name not in d[1]]
                by_filter[name] += len(gone)
                redundant = sum(name in f for _, f in own) - len(gone)
                found.append((part, order, step, before - len(gone), len(gone), redundant, sum(f == {name} for _, f in own), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)))
        expected += [(*row, by_filter[row[1][row[2] - 1]]) for row in found]
    got = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_a_document_at_a_time(spark, rows, longest):
    target = [(1, "three5 two7 été9 one1"), (2, None), (3, "unseen words here")]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    def buckets(text):
        found = words(text)
        return [zlib.crc32(" ".join(found[i : i + n]).encode()) % 100 for n in range(1, longest + 1) for i in range(len(found) - n + 1)]

    s, t = (Counter(b for row in table for b in buckets(row[1])) for table in (rows, target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)}
    expected = []
    for i, text, *_ in rows:
        own = [gain[b] for b in buckets(text)]
        weight = sum(own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words(text)) >= 20])
    able = sorted((e for e in expected if e[5]), key=lambda e: (-e[3], -1 if e[0] is None else e[0]))
    for rank, row in enumerate(able[: len(able) * 30 // 100], 1):
        row[4] = rank
    got = resampling.resample(spark.createDataFrame(rows, DOCS), spark.createDataFrame(target, "item_id long, text string"), percent=30, longest_run=longest, buckets=100)
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted((tuple(e[:5]) for e in expected), key=str)


def test_crc_of_every_length_equals_the_library():
    values = [b"", b"a", b"ab", b"\xff" * 7, b"x" * 95, b"y" * 96, b"z" * 97, b"w" * 5000, b"a"]
    assert resampling.crc32_of_each(pa.array(values, pa.large_binary())).tolist() == [zlib.crc32(v) for v in values]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.simhash_groups(docs).count() == 0
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert resampling.resample(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
