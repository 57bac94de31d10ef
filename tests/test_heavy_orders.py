"""A heavy order id is salted across tasks and gives the same milestones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderpulse.operators import orders
from orderpulse.operators.orders import dealt_by_order, heavy_orders, order_facts, sample_orders
from orderpulse.operators.requestors import requestor_orders
from orderpulse.plans.reports import delivery_statistics_from_facts
from orderpulse.sources.tables import read_order_events
from tests.conftest import data_dir


def _heavy_log(spark):
    """sf0.01 events plus one made-up order id repeated across thousands of rows."""
    base = read_order_events(spark, data_dir("sf0.01")).drop("loaded_at")
    start = dt.datetime(2024, 5, 1, 8)
    rows = []
    for i in range(6000):
        status = ["PendingAssignment", "Accepted", "PickedUp", "ArrivedatDoorStep", "Delivered"][i % 5]
        ts = start + dt.timedelta(minutes=i % 97, seconds=i)
        rows.append(("CU00000000001", "ODHEAVY", f"DP{i % 7:08d}", "110001", status, ts))
    heavy = spark.createDataFrame(rows, base.schema)
    return base.unionByName(heavy)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_heavy_order_is_detected(spark):
    found = heavy_orders(_heavy_log(spark), hot_rows=2000, fraction=0.5).collect()
    assert [r._hot_oid for r in found] == ["ODHEAVY"]
    assert found[0]._buckets >= 2


def test_salted_chain_equals_plain_chain(spark):
    events = _heavy_log(spark)
    assert heavy_orders(events, hot_rows=2000) is not None
    plain = order_facts(events, with_status_counts=True, hot_rows=10**12)
    salted = order_facts(events, with_status_counts=True, hot_rows=2000)
    assert _rows(salted) == _rows(plain)
    assert _rows(delivery_statistics_from_facts(salted)) == _rows(delivery_statistics_from_facts(plain))


def test_pairs_of_a_heavy_order_equal_plain_pairs(spark):
    events = _heavy_log(spark)
    assert _rows(requestor_orders(events, hot_rows=2000)) == _rows(requestor_orders(events, hot_rows=10**12))


def test_tasks_that_aggregate_by_order_hold_a_bounded_number_of_events(spark, monkeypatch):
    monkeypatch.setattr(orders, "ROWS_PER_TASK", 10_000)
    events = spark.range(400_000).selectExpr(
        "'U1' as requestor_id", "concat('O', id % 50000) as order_id", "'P1' as partner_id", "'500001' as pin_code", "'Accepted' as status",
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) as event_ts",
    ).coalesce(1)
    _, rows = sample_orders(events, fraction=0.1)
    assert abs(rows - 400_000) < 20_000
    sizes = [r["count"] for r in dealt_by_order(events, rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400_000 and max(sizes) < 15_000
    for report in (order_facts(events), requestor_orders(events)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        below_first_sort = plan[plan.rindex("Aggregate"):]
        assert "REPARTITION_BY_NUM" in below_first_sort
