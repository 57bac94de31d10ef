"""Order and customer jobs against the written rules in plain Python, one order at a time."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from orderpulse.functions import expressions
from orderpulse.plans import jobs
from orderpulse.sources.tables import read_order_events
from tests.conftest import data_dir
from tests.reference import normalised_rows, spark_rows

FIRSTS = [("accepted", "Accepted", "pending"), ("picked_up", "PickedUp", "accepted"), ("arrived", "ArrivedatDoorStep", "picked_up"), ("delivered", "Delivered", "pending")]
STAGES = [("pending", "accepted"), ("accepted", "picked_up"), ("picked_up", "arrived"), ("pending", "delivered")]


def minutes(a: dt.datetime | None, b: dt.datetime | None) -> int | None:
    return None if a is None or b is None else int((b - a).total_seconds() / 60)


def mean(values, scale: int = 1) -> Decimal | None:
    """Exact average of what is not null, rounded half away from zero to two places."""
    found = [v for v in values if v is not None]
    if not found:
        return None
    exact = Fraction(sum(found) * scale * 100, len(found))
    rounded = (Decimal(abs(exact.numerator)) / Decimal(exact.denominator)).quantize(Decimal(1), ROUND_HALF_UP)
    return (rounded if exact >= 0 else -rounded) / 100


def most_used(values) -> str | None:
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


class Model:
    """``orders`` that were placed, by id, and ``pairs`` of customer and order."""

    def __init__(self, rows):
        self.by_order, self.by_pair = defaultdict(list), defaultdict(list)
        for r in rows:
            self.by_order[r.order_id].append(r)
            self.by_pair[r.requestor_id, r.order_id].append(r)
        self.orders = {i: o for i, events in self.by_order.items() if (o := self._order(events))["pending"]}
        self.customers = defaultdict(list)
        for (customer, order), events in self.by_pair.items():
            self.customers[customer].append((events, self._order(self.by_order[order])))

    @staticmethod
    def _order(events) -> dict:
        o = {"pending": min((e.event_ts for e in events if e.status == "PendingAssignment"), default=None)}
        for name, status, since in FIRSTS:
            o[name] = min((e.event_ts for e in events if e.status == status and o[since] and e.event_ts >= o[since]), default=None)
        named = [(e.event_ts, e.partner_id) for e in events if e.partner_id]
        last = max((t for t, _ in named), default=None)
        o["partner"] = min((p for t, p in named if t == last), default="")
        o["pin"] = min((e.pin_code for e in events if e.pin_code is not None), default=None)
        o["minutes"] = [minutes(o[a], o[b]) for a, b in STAGES]
        o["counts"] = Counter(e.status for e in events)
        return o

    def group(self, order: dict) -> tuple:
        return order["pin"], order["partner"], order["pending"].month, order["pending"].year

    def groups(self, by) -> dict:
        found = defaultdict(list)
        for order in self.orders.values():
            found[by(order)].append(order)
        return found


def first_of(events, status: str):
    return min((e.event_ts for e in events if e.status == status), default=None)


def has(events, status: str) -> bool:
    return any(e.status == status for e in events)


def expected_rows(m: Model, name: str) -> list[tuple]:
    statuses = expressions.STATUSES
    counts = lambda orders: [sum(o["counts"][s] for o in orders) for s in statuses]
    averages = lambda orders: [mean(o["minutes"][k] for o in orders) for k in range(4)]
    delivered_in = lambda events: minutes(first_of(events, "PendingAssignment"), first_of(events, "Delivered"))
    outcomes = lambda own: [len(own), *(sum(has(e, s) for e, _ in own) for s in ("Delivered", "Cancelled", "DeliveryFailed"))]
    rates = lambda own: [mean((has(e, s) for e, _ in own), 100) for s in ("Cancelled", "DeliveryFailed")]
    prefers = lambda own: [most_used(min((x.pin_code for x in e if x.pin_code is not None), default=None) for e, _ in own), most_used(o["partner"] or None for _, o in own)]
    by_group, period = m.groups(m.group), lambda o: (o["pin"], o["pending"].month, o["pending"].year)
    customers = m.customers.items()
    return {
        "order_keys": lambda: [(i, o["pin"], o["partner"], o["pending"], o["pending"].month, o["pending"].year) for i, o in m.orders.items()],
        "order_milestones": lambda: [(i, *(o[k] for k in ("pending", "accepted", "picked_up", "arrived", "delivered"))) for i, o in m.orders.items()],
        "order_metrics": lambda: [(i, *m.group(o), *(None if v is None else Decimal(v) for v in o["minutes"])) for i, o in m.orders.items()],
        "attributed_events": lambda: [(i, e.status, e.event_ts, *m.group(o)) for i, o in m.orders.items() for e in m.by_order[i]],
        "delivery_statistics": lambda: [(*k, len(v), *counts(v), *averages(v)) for k, v in by_group.items()],
        "group_status_counts": lambda: [(*k, len(v), *counts(v)) for k, v in by_group.items()],
        "group_stage_averages": lambda: [(*k, *averages(v)) for k, v in by_group.items()],
        "pin_monthly_delivery_time": lambda: [(*k, len(v), sum(o["delivered"] is not None for o in v), mean(o["minutes"][3] for o in v)) for k, v in m.groups(period).items()],
        "requestor_outcome_counts": lambda: [(c, *outcomes(own)) for c, own in customers],
        "requestor_rates": lambda: [(c, *rates(own)) for c, own in customers],
        "requestor_delivery_time": lambda: [(c, mean(delivered_in(e) for e, _ in own)) for c, own in customers],
        "requestor_preferences": lambda: [(c, *prefers(own)) for c, own in customers],
        "requestor_statistics": lambda: [(c, *outcomes(own), *rates(own), mean(delivered_in(e) for e, _ in own), *prefers(own)) for c, own in customers],
    }[name]()


NAMES = [
    "order_keys", "order_milestones", "order_metrics", "attributed_events", "delivery_statistics", "group_status_counts", "group_stage_averages",
    "pin_monthly_delivery_time", "requestor_outcome_counts", "requestor_rates", "requestor_delivery_time", "requestor_preferences", "requestor_statistics",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def model(spark, request):
    folder = data_dir(request.param)
    return folder, Model(read_order_events(spark, folder).collect())


@pytest.mark.parametrize("name", NAMES)
def test_job_follows_the_rules(spark, model, name):
    folder, rules = model
    shown = lambda rows: [tuple(f"{v:.2f}" if isinstance(v, Decimal) else v for v in row) for row in rows]
    got, expected = spark_rows(getattr(jobs, name)(spark, folder)), normalised_rows(shown(expected_rows(rules, name)))
    assert len(got) == len(expected)
    assert [pair for pair in zip(got, expected) if pair[0] != pair[1]][:3] == []
