"""Forecasts: errors within bounds, no look into the future, and a row for everything asked."""

from __future__ import annotations

import datetime as dt
from math import isfinite, sqrt

import pytest
from pyspark.sql import functions as F

from orderpulse.operators import forecasts
from orderpulse.operators.orders import order_keys, order_metrics
from orderpulse.sources.tables import read_order_events
from tests.conftest import data_dir

CUTOFF = "2025-07-01 00:00:00"


def _error(pairs) -> float:
    pairs = list(pairs)
    return sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def events(spark, request):
    rows = read_order_events(spark, data_dir(request.param)).cache()
    yield rows
    rows.unpersist()


def test_delivery_time_forecast(events):
    rows = forecasts.delivery_time_forecast(events, CUTOFF).collect()
    truth = {r.order_id: r.time_to_deliver for r in order_metrics(events).collect()}
    placed = {r.order_id for r in order_keys(events).where(F.col("pending_ts") >= CUTOFF).collect()}
    assert {r.order_id for r in rows} == placed and len(rows) == len(placed)
    assert all(r.time_to_deliver == truth[r.order_id] for r in rows)
    assert all(isfinite(r.predicted_minutes) and r.predicted_minutes >= 0 for r in rows)
    past = [float(r.time_to_deliver) for r in order_metrics(events.where(F.col("event_ts") < CUTOFF)).where("time_to_deliver is not null").collect()]
    known = [r for r in rows if r.time_to_deliver is not None]
    plain = _error((sum(past) / len(past), r.time_to_deliver) for r in known)
    assert _error((r.predicted_minutes, r.time_to_deliver) for r in known) <= 1.1 * plain


def test_later_events_do_not_change_a_prediction(spark):
    events = read_order_events(spark, data_dir("sf0.001"))
    predicted = {r.order_id: r.predicted_minutes for r in forecasts.delivery_time_forecast(events, CUTOFF).collect()}
    # made up: from the cutoff on, only the events that place an order stay as they are
    later = (F.col("event_ts") >= CUTOFF) & (F.col("status") != "PendingAssignment")
    changed = events.withColumns({"pin_code": F.when(later, "000000").otherwise(F.col("pin_code")), "event_ts": F.when(later, F.expr("event_ts + interval 3 hours")).otherwise(F.col("event_ts"))})
    again = {r.order_id: r.predicted_minutes for r in forecasts.delivery_time_forecast(changed, CUTOFF).collect()}
    assert again == pytest.approx(predicted)
    demand = [tuple(r)[:3] for r in forecasts.pin_demand_forecast(events).orderBy("pin_code", "day").collect()]
    assert [tuple(r)[:3] for r in forecasts.pin_demand_forecast(changed).orderBy("pin_code", "day").collect()] == demand


def test_no_past_deliveries(spark):
    events = read_order_events(spark, data_dir("sf0.001"))
    rows = forecasts.delivery_time_forecast(events, "2020-01-01 00:00:00").collect()
    assert rows and all(r.predicted_minutes is None for r in rows)
    assert forecasts.pin_demand_forecast(events, "2020-01-01").count() == 0


def test_pin_demand_forecast(events):
    start, days = dt.date(2025, 7, 1), 7
    rows = forecasts.pin_demand_forecast(events, start.isoformat(), days).collect()
    past = [(r.pin_code, r.pending_ts.date()) for r in order_keys(events.where(F.col("event_ts") < CUTOFF)).collect()]
    pins = {pin for pin, _ in past if pin is not None}
    assert sorted((r.pin_code, r.day) for r in rows) == sorted((p, start + dt.timedelta(days=d)) for p in pins for d in range(days))
    assert all(isfinite(r.predicted_orders) and r.predicted_orders >= 0 for r in rows)
    placed = [(r.pin_code, r.pending_ts.date()) for r in order_keys(events).where(F.col("pending_ts") >= CUTOFF).collect()]
    assert all(r.actual_orders == placed.count((r.pin_code, r.day)) for r in rows)
    length = (start - min(day for _, day in past)).days
    daily = {pin: sum(p == pin for p, _ in past) / length for pin in pins}
    plain = _error((daily[r.pin_code], r.actual_orders) for r in rows)
    assert _error((r.predicted_orders, r.actual_orders) for r in rows) <= 1.1 * plain
