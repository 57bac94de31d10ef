"""Physical-plan checks: the reports stay JVM-side, read the log a bounded number of times
and push filters and column pruning into the Parquet scan."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from orderpulse.functions.expressions import rounded_average, rounded_percentage
from orderpulse.operators.time_travel import events_as_of
from orderpulse.plans import reports
from orderpulse.sources.tables import read_order_events
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivery_report_plan_shape(spark):
    plan = _plan(reports.delivery_statistics(read_order_events(spark, data_dir("sf0.01"))))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 2
    assert "Window" not in plan and "Join" not in plan


def test_requestor_report_plan_shape(spark):
    plan = _plan(reports.requestor_statistics(read_order_events(spark, data_dir("sf0.01"))))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("FileScan") <= 2
    assert plan.count("Exchange") <= 4


def test_time_travel_filter_reaches_the_scan(spark):
    events = events_as_of(read_order_events(spark, data_dir("sf0.01")), "2025-06-30 23:59:59")
    plan = _plan(reports.delivery_statistics(events))
    assert "PushedFilters: [IsNotNull(event_ts), LessThanOrEqual(event_ts" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.delivery_statistics(read_order_events(spark, data_dir("sf0.01"))))
    assert "loaded_at" not in plan


def test_figures_are_rounded_exactly_without_wide_decimals(spark):
    rows = [(41, 40), (-41, 40), (1, 3), (0, 7), (5, 0), (None, 3), (5, None), (9_999_999_900_000_001, 10**9), (-7, 8), (200, 201)]
    ratios = spark.createDataFrame(rows, "a long, b long").repartition(1)
    rounded = ratios.select("a", "b", rounded_average(ratios.a, ratios.b).alias("average"))
    cent = Decimal("0.01")
    expected = [None if a is None or not b else (Decimal(a) / b).quantize(cent, ROUND_HALF_UP) for a, b in rows]
    assert [r.average for r in rounded.collect()] == expected
    shares = ratios.where("a between 0 and b").select("a", "b", rounded_percentage(ratios.a, ratios.b).alias("share"))
    assert [r.share for r in shares.collect()] == [(Decimal(100 * r.a) / r.b).quantize(cent, ROUND_HALF_UP) for r in shares.collect()]
    assert "decimal(38" not in _plan(rounded) and "decimal(38" not in _plan(shares)
