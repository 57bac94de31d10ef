"""Approximate aggregates against exact counts, and linked accounts against union-find."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from orderpulse.plans import jobs
from orderpulse.sources.tables import read_order_events
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_percentiles_within_rank_bound(spark, scale):
    folder = data_dir(scale)
    exact_minutes = defaultdict(list)
    for row in jobs.sla_breached_orders(spark, folder, max_minutes=-10**9).collect():
        exact_minutes[row.pin_code].append(row.time_to_deliver)
    approx = {r.pin_code: r for r in jobs.delivery_time_percentiles_approx(spark, folder).collect()}
    assert set(approx) == set(exact_minutes)
    for pin, values in exact_minutes.items():
        values.sort()
        n = len(values)
        row = approx[pin]
        assert row.delivered_orders == n
        for p, got in ((0.5, row.p50_minutes), (0.9, row.p90_minutes)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{pin}: {got} is not one of the values"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_requestors_within_five_percent(spark, scale):
    folder = data_dir(scale)
    events = read_order_events(spark, folder).collect()
    exact = defaultdict(set)
    rows = Counter()
    for e in events:
        if e.pin_code is not None:
            exact[e.pin_code].add(e.requestor_id)
            rows[e.pin_code] += 1
    got = {r.pin_code: r for r in jobs.distinct_requestors_per_pin_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for pin, ids in exact.items():
        assert abs(got[pin].requestors - len(ids)) <= 0.05 * len(ids)
        assert got[pin].events == rows[pin]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linked_accounts_match_union_find(spark, scale):
    folder = data_dir(scale)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = defaultdict(set)
    for e in read_order_events(spark, folder).select("order_id", "requestor_id").collect():
        by_order[e.order_id].add(e.requestor_id)
    for requestors in by_order.values():
        first, *rest = sorted(requestors)
        for other in rest:
            parent[find(other)] = find(first)
    members = defaultdict(list)
    for r in {r for rs in by_order.values() if len(rs) > 1 for r in rs}:
        members[find(r)].append(r)
    expected = sorted(
        (r, min(ms), len(ms)) for ms in members.values() if len(ms) >= 2 for r in ms
    )
    got = sorted(tuple(r) for r in jobs.requestor_linked_accounts(spark, folder).collect())
    assert got == expected


def test_long_chain_of_shared_orders_settles_in_few_rounds(spark):
    from orderpulse.operators.graph import requestor_linked_accounts

    # Order i is shared by customers i and i+1: one chain of 300 accounts.
    rows = [(f"O{i:04d}", f"R{j:04d}") for i in range(299) for j in (i, i + 1)]
    events = spark.createDataFrame(rows, "order_id string, requestor_id string")
    got = requestor_linked_accounts(events, max_rounds=15).collect()
    assert len(got) == 300
    assert {(r.cluster_id, r.cluster_size) for r in got} == {("R0000", 300)}


def test_linked_accounts_refuse_to_return_unsettled_clusters(spark):
    import pytest

    from orderpulse.operators.graph import requestor_linked_accounts

    rows = [(f"O{i:04d}", f"R{j:04d}") for i in range(63) for j in (i, i + 1)]
    events = spark.createDataFrame(rows, "order_id string, requestor_id string")
    with pytest.raises(RuntimeError):
        requestor_linked_accounts(events, max_rounds=1)
