"""Fair partner comparison against a direct least-squares fit, and trips against one order at a time."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from orderpulse.operators.bundling import trip_bundling_savings
from orderpulse.operators.partner_effects import partner_fair_comparison
from orderpulse.sources.tables import read_order_events
from tests.conftest import data_dir
from tests.test_plain_model import Model

EVENTS = "requestor_id string, order_id string, partner_id string, pin_code string, status string, event_ts timestamp_ntz"
START = dt.datetime(2024, 3, 30, 22)


def fitted(orders: list[tuple[str, str, int]]) -> dict[str, tuple]:
    """Expected rows of (partner, pin, minutes) orders, group by group."""
    group = {partner: partner for partner, _, _ in orders}
    while True:
        by_pin = defaultdict(lambda: "~")
        for partner, pin, _ in orders:
            by_pin[pin] = min(by_pin[pin], group[partner])
        lower = {p: min(by_pin[pin] for partner, pin, _ in orders if partner == p) for p in group}
        if lower == group:
            break
        group = lower
    expected = {}
    for name in set(group.values()):
        own = [o for o in orders if group[o[0]] == name]
        partners, pins = (sorted({o[k] for o in own}) for k in (0, 1))
        design = np.zeros((len(own), len(partners) + len(pins)))
        for row, (partner, pin, _) in zip(design, own):
            row[[partners.index(partner), len(partners) + pins.index(pin)]] = 1
        took = np.array([o[2] for o in own], float)
        effects = np.linalg.lstsq(design, took, rcond=None)[0]
        usual = (design[:, len(partners):] @ effects[len(partners):]).mean()
        for k, partner in enumerate(partners):
            mine = design[:, k] == 1
            expected[partner] = (name, int(mine.sum()), took[mine].mean(), effects[k] + usual)
    return expected


def check_comparison(events, orders):
    rows, expected = partner_fair_comparison(events).collect(), fitted(orders)
    assert len(rows) == len(expected)
    for r in rows:
        group, count, average, adjusted = expected[r.partner_id]
        assert (r.group_id, r.delivered_orders) == (group, count)
        assert (r.avg_minutes, r.adjusted_minutes) == pytest.approx((average, adjusted), abs=1e-6)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_adjusted_minutes_equal_a_direct_fit(spark, scale):
    events = read_order_events(spark, data_dir(scale))
    orders = [(o["partner"], o["pin"], o["minutes"][3]) for o in Model(events.collect()).orders.values()]
    check_comparison(events, [o for o in orders if o[0] and o[1] is not None and o[2] is not None])


def test_a_long_chain_of_areas_and_a_partner_apart(spark):
    """Made-up orders: each partner shares one PIN with the next, so effects travel along the chain."""
    draw = random.Random(3)
    orders = [(f"P{k:02}", f"{k + side:06}", draw.randrange(10, 90)) for k in range(30) for side in (0, 0, 1)] + [("alone", "999999", 20)]
    rows = []
    for i, (partner, pin, minutes) in enumerate(orders):
        rows.append(("U", f"O{i}", None, pin, "PendingAssignment", START))
        rows.append(("U", f"O{i}", partner, pin, "Delivered", START + dt.timedelta(minutes=minutes)))
    check_comparison(spark.createDataFrame(rows, EVENTS), orders)


def test_no_deliveries_give_no_partners(spark):
    assert partner_fair_comparison(spark.createDataFrame([], EVENTS)).count() == 0


def bundled(placed: dict[str, list[dt.datetime]], max_wait: int, max_orders: int) -> dict[str, tuple]:
    expected = {}
    for pin, times in placed.items():
        trips: list[list[dt.datetime]] = []
        for at in sorted(times):
            if trips and len(trips[-1]) < max_orders and at - trips[-1][0] <= dt.timedelta(minutes=max_wait):
                trips[-1].append(at)
            else:
                trips.append([at])
        waited = sum((trip[-1] - at).total_seconds() for trip in trips for at in trip) / 60
        expected[pin] = (len(times), len(trips), pytest.approx(waited))
    return expected


def trips_of(events, *limits) -> dict[str, tuple]:
    rows = trip_bundling_savings(events, *limits).collect()
    assert len(rows) == len({r.pin_code for r in rows})
    return {r.pin_code: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trips_equal_a_walk_over_all_orders(spark, scale):
    events, placed = read_order_events(spark, data_dir(scale)), defaultdict(list)
    for order in Model(events.collect()).orders.values():
        if order["pin"] is not None:
            placed[order["pin"]].append(order["pending"])
    assert trips_of(events) == bundled(placed, 15, 3)
    assert trips_of(events, 3000, 4) == bundled(placed, 3000, 4)


@pytest.mark.parametrize("limits", [(15, 3), (60, 5), (200, 4), (0, 2), (15, 1)])
def test_dense_orders_link_across_hours(spark, limits):
    """Made-up orders, often at the same minute, over a night in which clocks change in some zones."""
    draw = random.Random(4)
    placed = {str(gap): [START + dt.timedelta(minutes=draw.randrange(0, gap * 150)) for _ in range(150)] for gap in (1, 5, 15, 40)}
    rows = [("U", f"{pin}-{i}", None, pin, "PendingAssignment", at) for pin, times in placed.items() for i, at in enumerate(times)]
    assert trips_of(spark.createDataFrame(rows * 2, EVENTS), *limits) == bundled(placed, *limits)
