"""Analytics, rankings, time travel and report merges against the rules in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from orderpulse.plans import jobs
from orderpulse.sources.tables import read_order_events, read_stored_delivery_stats
from tests.conftest import data_dir
from tests.reference import normalised_rows, spark_rows
from tests.test_plain_model import Model, expected_rows, first_of, has, mean, minutes

AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59)
STAGES = ["accept", "pickup", "arrive", "deliver"]


def ranked(counts: dict) -> list[tuple]:
    """(value, count, place), most frequent first, ties by value."""
    return [(v, counts[v], i) for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)), 1)]


def hours(values: list[dt.timedelta]) -> Decimal | None:
    """Exact average in hours, rounded half up to two places; no value is negative."""
    if not values:
        return None
    exact = Fraction(sum(v // dt.timedelta(microseconds=1) for v in values), len(values) * 3_600_000_000)
    return Decimal((200 * exact.numerator + exact.denominator) // (2 * exact.denominator)) / 100


class Facts:
    """What the expected rows are built from: the model, the same as of a moment, and the stored report."""

    def __init__(self, rows, stored):
        self.all, self.early, self.stored = Model(rows), Model([r for r in rows if r.event_ts <= AS_OF]), stored
        self.orders = self.all.orders

    def pairs(self, model: Model) -> list[tuple]:
        """Customer, order, first pending, first delivered, cancelled, failed, PIN and partner."""
        found = []
        for (customer, order), events in model.by_pair.items():
            pin = min((e.pin_code for e in events if e.pin_code is not None), default=None)
            partner = model._order(model.by_order[order])["partner"] or None
            found.append((customer, order, first_of(events, "PendingAssignment"), first_of(events, "Delivered"), has(events, "Cancelled"), has(events, "DeliveryFailed"), pin, partner))
        return found

    def order_times(self, model: Model) -> dict:
        found = defaultdict(list)
        for customer, _, pending, *_ in self.pairs(model):
            if pending:
                found[customer].append(pending)
        return {customer: sorted(times) for customer, times in found.items()}

    # merges of the fresh report with the stored one

    def fresh_and_stored(self) -> tuple[dict, dict]:
        return {r[:4]: r for r in expected_rows(self.all, "delivery_statistics")}, {r[:4]: r for r in self.stored}

    def delivery_statistics_upsert(self):
        fresh, stored = self.fresh_and_stored()
        return list((stored | fresh).values())

    def delivery_statistics_diff(self):
        fresh, stored = self.fresh_and_stored()
        total = lambda rows, key: rows[key][4] if key in rows else None
        change = lambda key: "added" if key not in stored else "removed" if key not in fresh else "changed"
        return [(*key, change(key), total(stored, key), total(fresh, key)) for key in fresh.keys() | stored.keys() if fresh.get(key) != stored.get(key)]

    # as of a moment

    def delivery_statistics_as_of(self):
        return expected_rows(self.early, "delivery_statistics")

    def requestor_statistics_as_of(self):
        return expected_rows(self.early, "requestor_statistics")

    def requestor_churn_risk(self):
        found = []
        for customer, times in self.order_times(self.early).items():
            since, gaps = AS_OF - times[-1], len(times) - 1
            if gaps and since * gaps > 3 * (times[-1] - times[0]):
                found.append((customer, len(times), times[-1], hours([b - a for a, b in zip(times, times[1:])]), hours([since])))
        return found

    # customers

    def requestor_orders(self):
        return self.pairs(self.all)

    def ranking(self, column: int):
        counts = defaultdict(Counter)
        for pair in self.pairs(self.all):
            if pair[column] is not None:
                counts[pair[0]][pair[column]] += 1
        return [(customer, *place) for customer, own in counts.items() for place in ranked(own)]

    def requestor_pin_ranking(self):
        return self.ranking(6)

    def requestor_partner_ranking(self):
        return self.ranking(7)

    def requestor_order_gaps(self):
        found = []
        for customer, times in self.order_times(self.all).items():
            gaps = [b - a for a, b in zip(times, times[1:])]
            found.append((customer, len(times), hours(gaps), hours([max(gaps)]) if gaps else None))
        return found

    def requestor_monthly_cohorts(self):
        active = Counter()
        for times in self.order_times(self.all).values():
            months = {t.year * 12 + t.month - 1 for t in times}
            active.update((min(months), month - min(months)) for month in months)
        return [(f"{first // 12}-{first % 12 + 1:02d}", since, n) for (first, since), n in active.items()]

    # orders by partner, PIN and month

    def by(self, *names: str) -> dict:
        values = {"pin": lambda o: o["pin"], "partner": lambda o: o["partner"], "month": lambda o: o["pending"].month, "year": lambda o: o["pending"].year, "hour": lambda o: o["pending"].hour}
        return self.all.groups(lambda o: tuple(values[name](o) for name in names))

    def order_final_partner(self):
        found = {order: self.all._order(events)["partner"] for order, events in self.all.by_order.items()}
        return [item for item in found.items() if item[1]]

    def partner_performance(self):
        took = lambda orders, stage: [o["minutes"][stage] for o in orders]
        return [(p, len(v), sum(m is not None for m in took(v, 3)), sum(o["counts"]["DeliveryFailed"] > 0 for o in v), mean(took(v, 0)), mean(took(v, 3))) for (p,), v in self.by("partner").items() if p]

    def partner_stage_time_trend(self):
        return [(*k, len(v), mean(o["minutes"][0] for o in v), mean(o["minutes"][1] for o in v)) for k, v in self.by("partner", "year", "month").items() if k[0]]

    def monthly_kpi_trend(self):
        cancelled = lambda orders: [o["counts"]["Cancelled"] > 0 for o in orders]
        return [(*k, len(v), sum(o["delivered"] is not None for o in v), sum(cancelled(v)), mean(cancelled(v), 100), mean(o["minutes"][3] for o in v)) for k, v in self.by("year", "month").items()]

    def hourly_demand(self):
        of_pin = {pin: len(v) for (pin,), v in self.by("pin").items()}
        return [(pin, hour, len(v), len(v) / of_pin[pin]) for (pin, hour), v in self.by("pin", "hour").items()]

    def top_partners_per_pin(self):
        counts = defaultdict(Counter)
        for order in self.orders.values():
            if order["partner"] and order["delivered"]:
                counts[order["pin"]][order["partner"]] += 1
        return [(pin, place, partner, n) for pin, own in counts.items() for partner, n, place in ranked(own)[:3]]

    def delivery_time_percentiles(self):
        found = []
        for (pin,), orders in self.by("pin").items():
            took = sorted(o["minutes"][3] for o in orders if o["minutes"][3] is not None)
            if took:
                found.append((pin, len(took), *(took[-(-p * len(took) // 10) - 1] for p in (5, 9))))
        return found

    def stage_duration_histogram(self):
        counts = Counter((stage, min(120, m // 5 * 5)) for o in self.orders.values() for stage, m in zip(STAGES, o["minutes"]) if m is not None)
        return [(*key, n) for key, n in counts.items()]

    def pin_partner_coverage(self):
        found = []
        for key, orders in self.by("pin", "month", "year").items():
            held = Counter(o["partner"] for o in orders if o["partner"])
            found.append((*key, len(orders), len(held), len(orders) - held.total(), max(held.values(), default=0) / len(orders)))
        return found

    def pin_failure_hotspots(self):
        failed = lambda orders: [o["counts"]["DeliveryFailed"] + o["counts"]["Returned"] > 0 for o in orders]
        return [(*k, len(v), sum(failed(v)), mean(failed(v), 100)) for k, v in self.by("pin", "month", "year").items()]

    def delivery_funnel(self):
        reached = lambda orders, name: [o[name] is not None for o in orders]
        return [(pin, len(v), *(sum(reached(v, n)) for n in ("accepted", "picked_up", "arrived", "delivered")), mean(reached(v, "delivered"), 100)) for (pin,), v in self.by("pin").items()]

    def delivery_statistics_rollup(self):
        figures = lambda orders: (len(orders), sum(o["counts"]["Delivered"] for o in orders), mean(o["minutes"][3] for o in orders))
        rows = [("pin", *k, *figures(v)) for k, v in self.by("year", "month", "pin").items()]
        rows += [("month", *k, None, *figures(v)) for k, v in self.by("year", "month").items()]
        return [*rows, ("all", None, None, None, *figures(list(self.orders.values())))]

    def sla_breached_orders(self):
        return [(i, *self.all.group(o), o["minutes"][3]) for i, o in self.orders.items() if o["minutes"][3] is not None and o["minutes"][3] > 45]


NAMES = [name for name in vars(Facts) if not name.startswith("_") and hasattr(jobs, name)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def facts(spark, request):
    folder = data_dir(request.param)
    columns = jobs.delivery_statistics(spark, folder).columns
    stored = [tuple(r) for r in read_stored_delivery_stats(spark, folder).select(columns).collect()]
    return folder, Facts(read_order_events(spark, folder).collect(), stored)


@pytest.mark.parametrize("name", NAMES)
def test_job_follows_the_rules(spark, facts, name):
    folder, rules = facts
    expected = [tuple(f"{v:.2f}" if isinstance(v, Decimal) else v for v in row) for row in getattr(rules, name)()]
    got, expected = spark_rows(getattr(jobs, name)(spark, folder)), normalised_rows(expected)
    assert len(got) == len(expected)
    assert [pair for pair in zip(got, expected) if pair[0] != pair[1]][:3] == []
