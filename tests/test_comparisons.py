"""Drivers of change, slowest periods and the shareable log against direct versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from orderpulse.operators import comparisons, sharing
from orderpulse.sources.tables import read_order_events
from tests.conftest import data_dir
from tests.reference import normalised_rows, spark_rows
from tests.test_plain_model import Model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(spark, request):
    events = read_order_events(spark, data_dir(request.param))
    return events, Model(events.collect())


def test_effects_add_up_to_the_change(log):
    events, model = log
    took = defaultdict(lambda: defaultdict(list))
    for order in model.orders.values():
        if order["minutes"][3] is not None:
            took[order["pending"].year * 12 + order["pending"].month - 1][order["pin"]].append(order["minutes"][3])
    average = lambda values: sum(values) / len(values)
    expected = {}
    for month in took.keys() & {m + 1 for m in took}:
        now, before = took[month], took[month - 1]
        all1, all0 = (sum(pins.values(), []) for pins in (now, before))
        for pin in now.keys() | before.keys():
            a1, a0 = average(now.get(pin) or before[pin]), average(before.get(pin) or now[pin])
            s1, s0 = len(now.get(pin, [])) / len(all1), len(before.get(pin, [])) / len(all0)
            expected[month // 12, month % 12 + 1, pin] = ((a1 - a0) * (s0 + s1) / 2, (s1 - s0) * ((a0 + a1) / 2 - (average(all1) + average(all0)) / 2))
    rows = comparisons.delivery_time_change_drivers(events).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys()
    assert all(got[key] == pytest.approx(expected[key], abs=1e-9) for key in expected)


@pytest.mark.parametrize("allowance", [0, 10])
def test_slowest_period_is_the_best_of_all_runs(log, allowance):
    events, model = log
    by_pin = defaultdict(list)
    for order_id, order in model.orders.items():
        if order["minutes"][3] is not None and order["pin"] is not None:
            by_pin[order["pin"]].append((order["pending"], order_id, order["minutes"][3]))
    expected = []
    for pin, orders in by_pin.items():
        orders.sort()
        usual = (2 * sum(o[2] for o in orders) + len(orders)) // (2 * len(orders))
        best = (0, 0, 0)
        for first in range(len(orders)):
            total = 0
            for last in range(first, len(orders)):
                total += orders[last][2] - usual - allowance
                if total > best[0]:
                    best = (total, first, last)
        if best[0] > 0:
            expected.append((pin, usual, orders[best[1]][0], orders[best[2]][0], best[2] - best[1] + 1, best[0]))
    assert spark_rows(comparisons.pin_slowest_period(events, allowance)) == normalised_rows(expected)


def test_shared_log_has_no_id_and_only_shared_areas(log):
    events, model = log
    rows = [e for own in model.by_order.values() for e in own]
    area = {e.pin_code or "": e.pin_code or "" for e in rows}
    users = lambda name: {e.requestor_id for e in rows if area[e.pin_code or ""] == name}
    for length in range(max(map(len, area)), 0, -1):
        small = {name for name in set(area.values()) if len(name) == length and len(users(name)) < 5}
        area = {pin: name[:-1] if name in small else name for pin, name in area.items()}
    hidden = len(users("")) < 5
    expected = Counter()
    for e in rows:
        name, placed = area[e.pin_code or ""], model.orders.get(e.order_id, {}).get("pending")
        if name or not hidden:
            seconds = None if placed is None else int((e.event_ts - placed).total_seconds())
            expected[name, e.status, placed and placed.year, placed and placed.month, seconds] += 1
    found = sharing.shareable_events(events, 5, "a made-up secret").collect()
    assert Counter(tuple(r)[3:] for r in found) == expected
    ids = {value for e in rows for value in (e.requestor_id, e.order_id, e.partner_id) if value}
    assert not ids & {value for r in found for value in r[:3]}
    assert len({r.order_ref for r in found}) == len({e.order_id for e in rows if area[e.pin_code or ""] or not hidden})


def test_areas_are_judged_again_after_each_cut(spark):
    """Made-up PINs: two rare ones share a start that is common enough, one has nothing in common."""
    at = dt.datetime(2024, 1, 1)
    pins = ["111"] * 5 + ["121", "122", "123", "124", "125", "999", None]
    rows = [(f"U{i}", f"O{i}", None, pin, "Accepted", at) for i, pin in enumerate(pins)]
    events = spark.createDataFrame(rows, "requestor_id string, order_id string, partner_id string, pin_code string, status string, event_ts timestamp_ntz")
    areas = {r.pin_code: r.pin_area for r in sharing.shared_areas(events, 5).collect()}
    assert areas == {"111": "111", "121": "12", "122": "12", "123": "12", "124": "12", "125": "12"}
