"""Data-quality lists over the event log and the stored report.

Each list is one aggregation (combined map-side) or a narrow filter, so
none of them gathers a group of rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.expressions import STATUSES, has_partner, latest_partner_key, partner_from_key, whole_minutes
from orderpulse.operators.orders import order_first_pending

EVENT_KEY = ["requestor_id", "order_id", "partner_id", "pin_code", "status", "event_ts"]
REPORT_KEY = ["pin_code", "partner_id", "order_month", "order_year"]


def key_violations(table: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations that repeat or hold a null; ``rows`` counts their rows."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter((F.col("rows") > 1) | any_null)


def orders_without_pending(events: DataFrame) -> DataFrame:
    """Orders with events but no exact PendingAssignment."""
    agg = events.groupBy("order_id").agg(
        F.count_if(F.col("status") == "PendingAssignment").alias("_pending"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct("requestor_id").alias("requestors"),
    )
    return agg.filter(F.col("_pending") == 0).drop("_pending")


def orders_with_several_pins(events: DataFrame) -> DataFrame:
    """Orders whose events carry two or more distinct non-null PINs.

    Distinct (order, PIN) pairs are formed first (a map-side combined
    aggregation); the per-order list then holds distinct PINs only.
    """
    distinct_pins = events.filter(F.col("pin_code").isNotNull()).select("order_id", "pin_code").distinct()
    agg = distinct_pins.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pin_count"),
        F.sort_array(F.collect_list("pin_code")).alias("pins"),
        F.min("pin_code").alias("chosen_pin"),
    )
    return agg.filter(F.col("pin_count") >= 2)


def orders_with_several_requestors(events: DataFrame) -> DataFrame:
    """Orders logged under more than one customer, with their event count."""
    per_requestor = events.groupBy("order_id", "requestor_id").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_requestor.groupBy("order_id").agg(
        F.sort_array(F.collect_list("requestor_id")).alias("requestor_ids"),
        F.sum("_n").alias("events"),
        F.count(F.lit(1)).alias("_k"),
    )
    return agg.filter(F.col("_k") >= 2).select("order_id", "requestor_ids", "events")


def duplicate_events(events: DataFrame) -> DataFrame:
    """Sets of two or more rows equal in all six event columns (nulls equal)."""
    counted = events.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2)


def unknown_status_counts(events: DataFrame) -> DataFrame:
    """Status values outside the 14-literal vocabulary, with row and order counts."""
    unknown = events.filter(~F.col("status").isin(STATUSES))
    return unknown.groupBy("status").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("order_id").alias("orders")
    )


def events_before_order_time(events: DataFrame) -> DataFrame:
    """Events stamped before their order's earliest PendingAssignment."""
    pending = order_first_pending(events)
    joined = events.select("order_id", "status", "event_ts").join(pending, "order_id")
    early = joined.filter(F.col("event_ts") < F.col("pending_ts"))
    return early.select(
        "order_id", "status", "event_ts", "pending_ts", whole_minutes("event_ts", "pending_ts").alias("minutes_before")
    )


def reassigned_orders(events: DataFrame) -> DataFrame:
    """Orders handled by two or more partners, with the partner finally credited."""
    partnered = events.filter(has_partner())
    per_partner = partnered.groupBy("order_id", "partner_id").agg(
        F.max("event_ts").alias("_last_ts")
    )
    agg = per_partner.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("partner_count"),
        F.sort_array(F.collect_list("partner_id")).alias("partners"),
        partner_from_key(F.min(latest_partner_key("_last_ts"))).alias("final_partner_id"),
    )
    return agg.filter(F.col("partner_count") >= 2)


def late_arriving_events(events: DataFrame) -> DataFrame:
    """Per load day: rows, late rows (over an hour), largest delay and late orders."""
    delay = whole_minutes("event_ts", "loaded_at")
    late = F.col("loaded_at") > F.col("event_ts") + F.expr("interval 1 hour")
    return (
        events.withColumn("load_day", F.to_date("loaded_at"))
        .groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.max(delay).alias("max_delay_minutes"),
            F.count_distinct(F.when(late, F.col("order_id"))).alias("late_orders"),
        )
    )


# Statuses that close an order, and statuses that mean it was opened again.
CLOSING_STATUSES = ["Delivered", "Cancelled"]
REOPENING_STATUSES = ["PendingAssignment", "Accepted"]


def order_reopen_events(events: DataFrame) -> DataFrame:
    """Orders with a PendingAssignment or Accepted event after they were first closed.

    An order is closed by its earliest Delivered or Cancelled event (ties at
    one instant name the smaller status).  Returns ``order_id, closed_ts,
    closed_status, reopen_events, first_reopen_ts``, counting reopening
    events strictly after the close, repeated rows included.  The close
    time is one partial aggregate per order; the join then meets each
    reopening event with its order's single close row, so a heavy order is
    streamed past one row rather than buffered.
    """
    closes = (
        events.filter(F.col("status").isin(*CLOSING_STATUSES))
        .groupBy("order_id")
        .agg(F.min(F.struct("event_ts", "status")).alias("_close"))
        .select("order_id", F.col("_close.event_ts").alias("closed_ts"), F.col("_close.status").alias("closed_status"))
    )
    reopens = events.filter(F.col("status").isin(*REOPENING_STATUSES)).select("order_id", "event_ts")
    late = reopens.join(closes, "order_id").filter(F.col("event_ts") > F.col("closed_ts"))
    return late.groupBy("order_id", "closed_ts", "closed_status").agg(
        F.count(F.lit(1)).alias("reopen_events"), F.min("event_ts").alias("first_reopen_ts")
    )

