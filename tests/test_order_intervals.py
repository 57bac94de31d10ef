"""Assignment rounds, concurrent orders and settling figures against plain, one-order-at-a-time versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderpulse.operators import assignments, settling
from orderpulse.sources.tables import read_order_events
from tests.conftest import data_dir
from tests.reference import normalised_rows, spark_rows
from tests.test_plain_model import mean, minutes

HOUR = dt.timedelta(hours=1)
SCHEMA = "requestor_id string, order_id string, partner_id string, pin_code string, status string, event_ts timestamp_ntz, loaded_at timestamp_ntz"


def _odd_events():
    """Made-up events: ties, repeats, missing partners and closings, and orders that span days."""
    at = lambda text: dt.datetime.fromisoformat(f"2024-03-{text}")
    rows = [
        ("A", "", "PendingAssignment", "01 23:50"), ("A", "P1", "Accepted", "01 23:55"), ("A", "P0", "Accepted", "01 23:55"),
        ("A", None, "Dropped", "02 00:10"), ("A", "", "PendingAssignment", "02 00:10"), ("A", "", "Accepted", "02 00:10"), ("A", "P1", "Accepted", "02 02:00"),
        ("A", "P9", "Delivered", "02 05:00"), ("A", "P1", "Rated", "03 09:00"),
        ("B", "P1", "Accepted", "02 05:00"), ("B", "P1", "accepted", "02 05:30"), ("B", "P1", "PickedUp", "04 06:00"),
        ("C", "P1", "Accepted", "02 04:59:59"), ("C", "P1", "Cancelled", "02 04:59:59"), ("C", "P1", "Accepted", "02 06:00"), ("C", "P1", "Returned", "02 07:00"),
        ("D", "P1", "Accepted", "05 00:00"), ("E", None, "PendingAssignment", "31 23:59:59"), ("E", "P1", "Delivered", "31 23:59:59"),
    ]
    found = [("U", order, partner, "1", status, at(ts), at(ts)) for order, partner, status, ts in rows]
    late = [("U", "E", None, "1", "PendingAssignment", at("31 23:00"), dt.datetime(2024, 4, 5)), ("U", "F", None, "1", "PendingAssignment", at("30 10:00"), dt.datetime(2024, 4, 1)), ("U", "F", None, "1", "PendingAssignment", dt.datetime(2024, 2, 29, 23), dt.datetime(2024, 4, 3, 12))]
    return [*found, *late, found[1], found[4]]


@pytest.fixture(scope="module", params=["odd rows", "sf0.001", "odd"])
def events(spark, request):
    frame = spark.createDataFrame(_odd_events(), SCHEMA) if request.param == "odd rows" else read_order_events(spark, data_dir(request.param))
    by_order = defaultdict(list)
    for row in frame.collect():
        by_order[row.order_id].append(row)
    return frame, by_order


def _same(got, expected):
    got, expected = spark_rows(got), normalised_rows(expected)
    assert len(got) == len(expected)
    assert [pair for pair in zip(got, expected) if pair[0] != pair[1]][:3] == []


def _rounds(by_order):
    """Every request's order, number, time, acceptance, partner, minutes and whether it was given back."""
    found = []
    for order, rows in by_order.items():
        starts = sorted({r.event_ts for r in rows if r.status == "PendingAssignment"})
        for nth, (start, end) in enumerate(zip(starts, [*starts[1:], dt.datetime.max]), 1):
            own = [r for r in rows if start <= r.event_ts < end]
            accepted = min((r.event_ts for r in own if r.status == "Accepted"), default=None)
            partner = min((r.partner_id for r in own if r.status == "Accepted" and r.event_ts == accepted and r.partner_id), default="")
            dropped = accepted is not None and any(r.status == "Dropped" and r.event_ts >= accepted for r in own)
            found.append((order, nth, start, accepted, partner, minutes(start, accepted), dropped))
    return found


def test_assignment_rounds(events):
    frame, by_order = events
    _same(assignments.assignment_rounds(frame), _rounds(by_order))


def test_partner_response_times(events):
    frame, by_order = events
    groups = defaultdict(list)
    for _, _, start, _, partner, wait, dropped in _rounds(by_order):
        if partner:
            groups[partner, start.year, start.month].append((wait, dropped))
    expected = []
    for key, answers in groups.items():
        waits, given_back = sorted(wait for wait, _ in answers), sum(dropped for _, dropped in answers)
        share = (Decimal(100 * given_back) / len(answers)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected.append((*key, len(answers), waits[(len(waits) - 1) // 2], share))
    _same(assignments.partner_response_times(frame), expected)


def test_partner_concurrent_orders(events):
    frame, by_order = events
    held = defaultdict(list)
    for rows in by_order.values():
        last = max(r.event_ts for r in rows)
        accepted = sorted({r.event_ts for r in rows if r.status == "Accepted" and r.partner_id})
        for start, following in zip(accepted, [*accepted[1:], last]):
            partner = min(r.partner_id for r in rows if r.status == "Accepted" and r.event_ts == start and r.partner_id)
            closed = min((r.event_ts for r in rows if r.status in ("Delivered", "Returned", "Cancelled") and r.event_ts >= start), default=last)
            if start < min(following, closed):
                held[partner].append((start, min(following, closed)))
    most = Counter()
    for partner, spans in held.items():
        hours = set()
        for start, end in spans:
            hour = start.replace(minute=0, second=0, microsecond=0)
            while hour < end:
                hours.add(hour)
                hour += HOUR
        for hour in hours:
            near = [(a, b) for a, b in spans if a < hour + HOUR and b > hour]
            moments = [max(a, hour) for a, _ in near]
            most[partner, hour] = max(sum(a <= moment < b for a, b in near) for moment in moments)
    _same(assignments.partner_concurrent_orders(frame), [(*key, n) for key, n in most.items()])


@pytest.mark.parametrize("days", [6])
def test_monthly_figures_settling(events, days):
    frame, by_order = events

    def figures(before: dt.datetime) -> dict:
        found = defaultdict(list)
        for rows in by_order.values():
            known = [r for r in rows if r.loaded_at < before]
            placed = min((r.event_ts for r in known if r.status == "PendingAssignment"), default=None)
            if placed:
                found[placed.year, placed.month].append(minutes(placed, min((r.event_ts for r in known if r.status == "Delivered" and r.event_ts >= placed), default=None)))
        return {month: (len(took), sum(m is not None for m in took), mean(took)) for month, took in found.items()}

    final, expected = figures(dt.datetime.max), []
    for year, month in final:
        end = dt.datetime(year + month // 12, month % 12 + 1, 1)
        for after in range(days + 1):
            now = figures(end + dt.timedelta(days=after)).get((year, month), (0, 0, None))
            expected.append((year, month, after, *now, now == final[year, month]))
    _same(settling.monthly_figures_settling(frame, days), [tuple(f"{v:.2f}" if hasattr(v, "quantize") else v for v in row) for row in expected])
