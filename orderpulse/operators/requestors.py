"""Per-customer facts: (requestor, order) pairs, outcomes and preferences.

A *pair* is a distinct (requestor_id, order_id).  Times, flags and PIN come
from the pair's own events; the final partner comes from the whole order.
Orders are dealt to tasks of a bounded number of events for that, and every per-requestor
figure is an aggregate over pairs, so a bulk customer with a large share of
all orders is combined map-side rather than landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.expressions import (
    CANCELLED,
    DELIVERED,
    FAILED,
    PENDING,
    is_status,
    latest_partner_key,
    partner_from_key,
    rounded_average,
    rounded_percentage,
    whole_minutes,
)
from orderpulse.operators.orders import HOT_ORDER_ROWS, dealt_by_order, order_final_partner, sample_orders, split_by_weight

PAIR_COLUMNS = ["requestor_id", "order_id", "pending_ts", "delivered_ts", "is_cancelled", "is_failed", "pin_code", "partner_id"]


def _pairs(events: DataFrame, *extra: Column) -> DataFrame:
    return events.groupBy("requestor_id", "order_id").agg(
        F.min(F.when(is_status(PENDING), F.col("event_ts"))).alias("pending_ts"),
        F.min(F.when(is_status(DELIVERED), F.col("event_ts"))).alias("delivered_ts"),
        F.bool_or(is_status(CANCELLED)).alias("is_cancelled"),
        F.bool_or(is_status(FAILED)).alias("is_failed"),
        F.min("pin_code").alias("pin_code"),
        *extra,
    )


def requestor_orders(events: DataFrame, hot_rows: int = HOT_ORDER_ROWS) -> DataFrame:
    """One row per (requestor_id, order_id) with times, flags, PIN and final partner.

    The events are read and shuffled once: an order's final partner is the latest one among its
    pairs.  Only for orders with an outsized share of the events is it aggregated apart and joined.
    """
    heavy, rows = sample_orders(events, hot_rows)
    large, others = (None, events) if heavy is None else split_by_weight(events, heavy)
    latest = F.min("_latest").over(Window.partitionBy("order_id"))
    partner = F.when(F.col("order_id").isNotNull(), partner_from_key(latest))
    pairs = _pairs(dealt_by_order(others, rows), F.min(latest_partner_key()).alias("_latest")).withColumn("partner_id", partner).select(*PAIR_COLUMNS)
    if large is None:
        return pairs
    return pairs.unionByName(_pairs(large).join(order_final_partner(large), "order_id", "left").select(*PAIR_COLUMNS))


def _pair_minutes(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("_minutes", whole_minutes("pending_ts", "delivered_ts"))


def requestor_outcome_counts(pairs: DataFrame) -> DataFrame:
    """Orders placed, delivered, cancelled and failed per requestor."""
    return pairs.groupBy("requestor_id").agg(
        F.count(F.lit(1)).alias("total_orders_placed"),
        F.count("delivered_ts").alias("total_delivered"),
        F.count_if("is_cancelled").alias("total_cancelled"),
        F.count_if("is_failed").alias("total_delivery_failed"),
    )


def requestor_rates(pairs: DataFrame) -> DataFrame:
    """Cancellation and failure percentages per requestor."""
    counts = pairs.groupBy("requestor_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("is_cancelled").alias("_c"),
        F.count_if("is_failed").alias("_f"),
    )
    return counts.select(
        "requestor_id",
        rounded_percentage(F.col("_c"), F.col("_n")).alias("cancellation_rate"),
        rounded_percentage(F.col("_f"), F.col("_n")).alias("failure_rate"),
    )


def requestor_delivery_time(pairs: DataFrame) -> DataFrame:
    """Average whole minutes from first pending to first delivered per requestor."""
    agg = _pair_minutes(pairs).groupBy("requestor_id").agg(
        F.sum("_minutes").alias("_s"), F.count("_minutes").alias("_n")
    )
    return agg.select("requestor_id", rounded_average(F.col("_s"), F.col("_n")).alias("avg_time_to_deliver"))


def requestor_preferences(pairs: DataFrame) -> DataFrame:
    """Most-used PIN and most frequent final partner per requestor (ties to smallest)."""
    return pairs.groupBy("requestor_id").agg(
        F.mode("pin_code", deterministic=True).alias("most_used_pin"),
        F.mode("partner_id", deterministic=True).alias("most_frequent_partner_id"),
    )


def requestor_statistics_from_pairs(pairs: DataFrame) -> DataFrame:
    """The per-customer report, computed in one aggregation over pairs."""
    agg = _pair_minutes(pairs).groupBy("requestor_id").agg(
        F.count(F.lit(1)).alias("total_orders_placed"),
        F.count("delivered_ts").alias("total_delivered"),
        F.count_if("is_cancelled").alias("total_cancelled"),
        F.count_if("is_failed").alias("total_delivery_failed"),
        F.sum("_minutes").alias("_s"),
        F.count("_minutes").alias("_m"),
        F.mode("pin_code", deterministic=True).alias("most_used_pin"),
        F.mode("partner_id", deterministic=True).alias("most_frequent_partner_id"),
    )
    return agg.select(
        "requestor_id",
        "total_orders_placed",
        "total_delivered",
        "total_cancelled",
        "total_delivery_failed",
        rounded_percentage(F.col("total_cancelled"), F.col("total_orders_placed")).alias("cancellation_rate"),
        rounded_percentage(F.col("total_delivery_failed"), F.col("total_orders_placed")).alias("failure_rate"),
        rounded_average(F.col("_s"), F.col("_m")).alias("avg_time_to_deliver"),
        "most_used_pin",
        "most_frequent_partner_id",
    )


# Per-requestor columns that add up over pairs.
REQUESTOR_SUM_COLUMNS = ["total_orders_placed", "total_delivered", "total_cancelled", "total_delivery_failed", "_s", "_m"]


def requestor_sums(pairs: DataFrame) -> DataFrame:
    """Per requestor: the additive columns of the report (counts and minute sums)."""
    return _pair_minutes(pairs).groupBy("requestor_id").agg(
        F.count(F.lit(1)).alias("total_orders_placed"),
        F.count("delivered_ts").alias("total_delivered"),
        F.count_if("is_cancelled").alias("total_cancelled"),
        F.count_if("is_failed").alias("total_delivery_failed"),
        F.sum("_minutes").alias("_s"),
        F.count("_minutes").alias("_m"),
    )


def requestor_value_counts(pairs: DataFrame, value: str) -> DataFrame:
    """Pairs per (requestor, non-null ``value``) as ``_n``; these add up over pairs too."""
    return pairs.filter(F.col(value).isNotNull()).groupBy("requestor_id", value).agg(F.count(F.lit(1)).alias("_n"))


def most_frequent(counts: DataFrame, value: str, name: str) -> DataFrame:
    """Per requestor: the ``value`` with the most pairs, ties to the smallest."""
    best = F.min(F.struct((-F.col("_n")).alias("rank"), F.col(value).alias("value")))
    return counts.groupBy("requestor_id").agg(best["value"].alias(name))


def requestor_statistics_from_parts(sums: DataFrame, pin_counts: DataFrame, partner_counts: DataFrame) -> DataFrame:
    """The per-customer report from its additive parts (see :func:`requestor_sums`)."""
    top_pin = most_frequent(pin_counts, "pin_code", "most_used_pin")
    top_partner = most_frequent(partner_counts, "partner_id", "most_frequent_partner_id")
    return sums.join(top_pin, "requestor_id", "left").join(top_partner, "requestor_id", "left").select(
        "requestor_id",
        "total_orders_placed",
        "total_delivered",
        "total_cancelled",
        "total_delivery_failed",
        rounded_percentage(F.col("total_cancelled"), F.col("total_orders_placed")).alias("cancellation_rate"),
        rounded_percentage(F.col("total_delivery_failed"), F.col("total_orders_placed")).alias("failure_rate"),
        rounded_average(F.col("_s"), F.col("_m")).alias("avg_time_to_deliver"),
        "most_used_pin",
        "most_frequent_partner_id",
    )


def rank_by_frequency(pairs: DataFrame, value: str) -> DataFrame:
    """Rank each requestor's non-null ``value`` by the number of pairs holding it.

    Returns ``requestor_id, <value>, orders, rn`` with rn 1..n, orders
    descending then value ascending.  The count is a partial aggregate; the
    window then sorts one requestor's distinct values, which are few.
    """
    counts = pairs.filter(F.col(value).isNotNull()).groupBy("requestor_id", value).agg(
        F.count(F.lit(1)).alias("orders")
    )
    window = Window.partitionBy("requestor_id").orderBy(F.col("orders").desc(), F.col(value).asc())
    return counts.withColumn("rn", F.row_number().over(window))
