"""The two stored reports and their building blocks.

``delivery_statistics``: one row per (PIN, final partner, month, year) of
order time with the order count, 14 status event counts and four average
stage minutes.  ``requestor_statistics``: one row per customer with order
outcomes, rates, average delivery minutes, most-used PIN and partner.

Plan shape of the delivery report: one aggregation of the log to one row
per order (status counts, order time, PIN, final partner and milestones, all
combined map-side) and one aggregation by report group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.expressions import STATUS_COLUMNS, rounded_average
from orderpulse.operators.incremental import add_by_difference
from orderpulse.operators.orders import ORDER_GROUP, keys_from_summary, order_facts, order_summary
from orderpulse.operators.requestors import requestor_orders, requestor_statistics_from_pairs

STAGE_COLUMNS = {
    "time_to_accept": "accept_minutes",
    "time_to_pickup": "pickup_minutes",
    "time_to_arrive_at_doorstep": "arrive_minutes",
    "time_to_deliver": "deliver_minutes",
}

DELIVERY_REPORT_COLUMNS = ORDER_GROUP + ["total_orders"] + STATUS_COLUMNS + list(STAGE_COLUMNS)

REQUESTOR_REPORT_COLUMNS = [
    "requestor_id",
    "total_orders_placed",
    "total_delivered",
    "total_cancelled",
    "total_delivery_failed",
    "cancellation_rate",
    "failure_rate",
    "avg_time_to_deliver",
    "most_used_pin",
    "most_frequent_partner_id",
]


def _stage_aggs() -> list:
    aggs = []
    for minutes in STAGE_COLUMNS.values():
        aggs += [F.sum(minutes).alias(f"_s_{minutes}"), F.count(minutes).alias(f"_n_{minutes}")]
    return aggs


def _stage_averages() -> list:
    return [
        rounded_average(F.col(f"_s_{minutes}"), F.col(f"_n_{minutes}")).alias(name)
        for name, minutes in STAGE_COLUMNS.items()
    ]


def delivery_group_sums(facts: DataFrame) -> DataFrame:
    """Per report group: order count, status sums and the sum and count behind each average.

    Every column adds up across disjoint sets of orders, so the sums of a
    union of order sets are the column-wise sums of their group sums.
    """
    return facts.groupBy(*ORDER_GROUP).agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[F.sum(c).alias(c) for c in STATUS_COLUMNS],
        *_stage_aggs(),
    )


SUM_COLUMNS = ["total_orders"] + STATUS_COLUMNS + [
    f"_{kind}_{minutes}" for minutes in STAGE_COLUMNS.values() for kind in ("s", "n")
]


def add_group_sums(base: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """``base + added - removed`` per report group; groups left without orders are dropped.

    Used to keep a stored report current: ``added`` holds the group sums of
    recomputed orders, ``removed`` those of the same orders as stored
    before, so only those orders and their groups are aggregated.
    """
    return add_by_difference(base, added, removed, ORDER_GROUP, SUM_COLUMNS, "total_orders")


def delivery_statistics_from_sums(sums: DataFrame) -> DataFrame:
    """The delivery report (23 columns) from per-group sums."""
    return sums.select(*ORDER_GROUP, "total_orders", *STATUS_COLUMNS, *_stage_averages())


def delivery_statistics_from_facts(facts: DataFrame) -> DataFrame:
    """Aggregate per-order facts (with status counts) into the delivery report."""
    return delivery_statistics_from_sums(delivery_group_sums(facts))


def delivery_statistics(events: DataFrame, copies: Column | None = None) -> DataFrame:
    """Monthly delivery report per PIN and final partner (23 columns); a row counts as ``copies`` events, by default one."""
    return delivery_statistics_from_facts(order_facts(events, with_status_counts=True, copies=copies))


def group_status_counts(events: DataFrame) -> DataFrame:
    """Per report group: order count and the 14 status event counts."""
    keys = keys_from_summary(order_summary(events, with_status_counts=True))
    return keys.groupBy(*ORDER_GROUP).agg(
        F.count(F.lit(1)).alias("total_orders"), *[F.sum(c).alias(c) for c in STATUS_COLUMNS]
    )


def group_stage_averages(events: DataFrame) -> DataFrame:
    """Per report group: the four average stage minutes, each order weighted once."""
    agg = order_facts(events).groupBy(*ORDER_GROUP).agg(*_stage_aggs())
    return agg.select(*ORDER_GROUP, *_stage_averages())


def requestor_statistics(events: DataFrame) -> DataFrame:
    """Per-customer report (10 columns)."""
    return requestor_statistics_from_pairs(requestor_orders(events))
