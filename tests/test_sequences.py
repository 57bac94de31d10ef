"""Bucketed neighbour pairs equal a plain per-key sort, across day boundaries and ties."""

from __future__ import annotations

import datetime as dt
import random

from orderpulse.operators.sequences import consecutive_pairs


def test_pairs_match_a_full_sort(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    # One heavy key spread over many days, a few light keys, ties and exact repeats.
    for key, n in (("HOT", 400), ("A", 5), ("B", 1), ("C", 3)):
        for _ in range(n):
            ts = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20, 7))
            rows.append((key, ts, rng.choice(["Accepted", "Delivered", "PickedUp"])))
    rows += rows[:10]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, s string")
    got = sorted(tuple(r) for r in consecutive_pairs(df, "k", ["ts", "s"], "s").collect())
    expected = []
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        expected += [(key, a[2], b[2]) for a, b in zip(ordered, ordered[1:])]
    assert got == sorted(expected)

