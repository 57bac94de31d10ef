"""Alerts for unanswered orders: the same for any order of arrival, and after a stop."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderpulse.sources.tables import read_order_events
from orderpulse.streaming import alerts
from tests.conftest import data_dir

SCHEMA = "requestor_id string, order_id string, partner_id string, pin_code string, status string, event_ts timestamp_ntz, loaded_at timestamp_ntz"
WAIT = dt.timedelta(minutes=15)


def _expected(events) -> set[tuple]:
    by_order, rows = defaultdict(list), events.collect()
    for row in rows:
        by_order[row.order_id].append(row)
    clock, found = max(r.event_ts for r in rows), set()
    for order, own in by_order.items():
        placed = min((r.event_ts for r in own if r.status == "PendingAssignment"), default=None)
        if placed and placed + WAIT <= clock:
            answered = min((r.event_ts for r in own if r.status != "PendingAssignment" and r.event_ts >= placed), default=None)
            if answered is None or answered > placed + WAIT:
                found.add((order, min((r.pin_code for r in own if r.pin_code is not None), default=None), placed, answered))
    return found


def _odd_events(spark):
    """Made-up events that answer exactly at the deadline or just after, and arrive late or twice."""
    at = lambda minute, second=0: dt.datetime(2024, 5, 1, 10, minute, second)
    rows = [
        ("A", "PendingAssignment", at(0)), ("A", "Accepted", at(15)), ("B", "PendingAssignment", at(0)), ("B", "accepted", at(15, 1)),
        ("C", "PendingAssignment", at(20)), ("C", "Accepted", at(5)), ("C", "PendingAssignment", at(1)), ("D", "PendingAssignment", at(40)),
        ("E", "Accepted", at(1)), ("F", "PendingAssignment", at(25)), ("B", "accepted", at(15, 1)), ("G", "PendingAssignment", at(45)), ("H", "Rated", at(55, 1)),
    ]
    return spark.createDataFrame([("U", order, None, pin, status, ts, ts) for (order, status, ts), pin in zip(rows, [None, "2", "1"] * 5)], SCHEMA)


@pytest.mark.parametrize("arrival", ["loaded_at", "event_ts", "status"])
@pytest.mark.parametrize("table", ["odd rows", "odd"])
def test_alerts_do_not_depend_on_arrival(spark, tmp_path, table, arrival):
    events = _odd_events(spark) if table == "odd rows" else read_order_events(spark, data_dir(table)).where(F.col("event_ts") < "2024-03-01")
    root, landing = str(tmp_path / "tables"), str(tmp_path / "landing")
    events.repartitionByRange(4, arrival).write.parquet(f"{landing}/part=1")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(f"{landing}/*")
    assert {tuple(r) for r in alerts.unanswered_orders(spark, stream, root).collect()} == _expected(events)


def test_alerts_go_on_after_a_stop_and_are_withdrawn(spark, tmp_path):
    events, root, landing = _odd_events(spark), str(tmp_path / "tables"), str(tmp_path / "landing")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{landing}/*")
    first = events.where("status = 'PendingAssignment'")
    first.coalesce(1).write.parquet(f"{landing}/part=1")
    assert {tuple(r) for r in alerts.unanswered_orders(spark, stream, root).collect()} == _expected(first)
    events.where("status != 'PendingAssignment'").coalesce(1).write.parquet(f"{landing}/part=2")
    final = {tuple(r) for r in alerts.unanswered_orders(spark, stream, root).collect()}
    assert final == _expected(events)
    assert {r[0] for r in final} == {"B", "D", "F"}


def test_a_batch_is_judged_without_python_for_each_order(spark):
    """Made-up events; one without a status and one without an order count like any other."""
    at = lambda minute: dt.datetime(2024, 5, 1, 10, minute)
    rows = [("A", "PendingAssignment", at(0)), ("A", None, at(20)), (None, "PendingAssignment", at(5))]
    events = spark.createDataFrame([("U", order, None, "1", status, ts, ts) for order, status, ts in rows], SCHEMA)
    judged = alerts._judged(alerts._order_times(events), 15)
    assert {tuple(r) for r in judged.collect()} == {("A", "1", at(0), at(20), True), (None, "1", at(5), None, True)}
    assert "Pandas" not in judged._jdf.queryExecution().toString()
