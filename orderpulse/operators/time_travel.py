"""Time travel: views of the log as it stood at a chosen moment.

Only events with ``event_ts <= as_of`` count, as if later events had not
happened.  The cut is a plain filter, so Spark pushes it into the Parquet
scan and skips row groups whose ``event_ts`` range lies after ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.expressions import (
    CANCELLED,
    DELIVERED,
    PENDING,
    RETURNED,
    is_status,
    latest_partner_key,
    latest_value_key,
    partner_from_key,
    whole_minutes,
)

DEFAULT_AS_OF = "2025-06-30 23:59:59"


def _as_of_literal(as_of: str | dt.datetime) -> F.Column:
    text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(as_of, dt.datetime) else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def events_as_of(events: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The events that had happened by ``as_of``."""
    return events.filter(F.col("event_ts") <= _as_of_literal(as_of))


def order_status_as_of(events: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each order's latest status, its time and final partner as of ``as_of``."""
    agg = events_as_of(events, as_of).groupBy("order_id").agg(
        F.min(latest_value_key(F.col("status"))).alias("_latest"),
        F.max("event_ts").alias("status_ts"),
        partner_from_key(F.min(latest_partner_key())).alias("_partner"),
    )
    return agg.select(
        "order_id",
        F.col("_latest")["value"].alias("status"),
        "status_ts",
        F.coalesce(F.col("_partner"), F.lit("")).alias("partner_id"),
    )


def open_orders_as_of(events: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Placed, unfinished orders at ``as_of`` with their last status and minutes open."""
    finished = F.col("status").isin(DELIVERED, CANCELLED, RETURNED)
    agg = events_as_of(events, as_of).groupBy("order_id").agg(
        F.min(F.when(is_status(PENDING), F.col("event_ts"))).alias("pending_ts"),
        F.bool_or(finished).alias("_finished"),
        F.min(latest_value_key(F.col("status"))).alias("_latest"),
    )
    open_orders = agg.filter(F.col("pending_ts").isNotNull() & ~F.col("_finished"))
    return open_orders.withColumn("_as_of", _as_of_literal(as_of)).select(
        "order_id",
        "pending_ts",
        F.col("_latest")["value"].alias("last_status"),
        whole_minutes("pending_ts", "_as_of").alias("minutes_open"),
    )
