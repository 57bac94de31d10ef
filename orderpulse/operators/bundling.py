"""What if partners carried orders for the same PIN together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.orders import order_keys

SECOND = 1_000_000
HOUR = 3600 * SECOND


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def trip_bundling_savings(events: DataFrame, max_wait: int = 15, max_orders: int = 3) -> DataFrame:
    """Trips that each PIN would need, and how long its orders would wait for their trip's last one.

    Columns: ``pin_code, orders, trips, waited_minutes``.  In order of placement, an order joins the
    latest trip if that has fewer than ``max_orders`` orders and began at most ``max_wait`` minutes
    earlier; otherwise it opens a trip.  Orders without a PIN are left out.

    Where a trip begins depends on all orders before it, yet no task sees all orders of a PIN: at
    most ``max_orders - 1`` orders of an hour can join a trip from before.  So each hour is worked out
    once for every number of such orders, and a PIN's hours are then linked by their results.
    """
    wait, none = max_wait * 60 * SECOND, F.lit(0).cast("long")

    def trip(first: Column, size: Column, last: Column, trips: Column, waited: Column) -> Column:
        """The latest trip, and the number of trips and the waiting time up to now."""
        return F.struct(first.alias("first"), size.alias("size"), last.alias("last"), trips.alias("trips"), waited.alias("waited"))

    full = trip(none, F.lit(max_orders).cast("long"), none, none, none)

    def add(now: Column, at: Column) -> Column:
        joins = (now["size"] < max_orders) & (at <= now["first"] + wait)
        joined = trip(now["first"], now["size"] + 1, at, now["trips"], now["waited"] + now["size"] * (at - now["last"]))
        return F.when(joins, joined).otherwise(trip(at, none + 1, at, now["trips"] + 1, now["waited"]))

    def link(now: Column, hour: Column) -> Column:
        joining = F.filter(hour["head"], lambda at, i: (now["size"] + i < max_orders) & (at <= now["first"] + wait))

        def rest(entered: Column) -> Column:
            later = F.get(hour["runs"], F.size(joining))
            both = trip(later["first"], later["size"], later["last"], entered["trips"] + later["trips"], entered["waited"] + later["waited"])
            return F.when(F.size(joining) < hour["orders"], both).otherwise(entered)

        return _let(F.aggregate(joining, now, add), rest)

    at = F.expr("(pending_ts - timestamp_ntz'1970-01-01 00:00:00') div interval '0.000001' second").alias("at")
    placed = order_keys(events).where(F.col("pin_code").isNotNull()).select("pin_code", at)
    hours = placed.groupBy("pin_code", F.floor(F.col("at") / HOUR).alias("hour")).agg(F.sort_array(F.collect_list("at")).alias("times"))
    entries = F.sequence(F.lit(1), F.least(F.lit(max_orders), F.size("times")))
    runs = F.transform(entries, lambda k: F.aggregate(F.slice("times", k, F.size("times")), full, add))
    worked = hours.select("pin_code", F.struct("hour", F.size("times").alias("orders"), F.slice("times", 1, max_orders).alias("head"), runs.alias("runs")).alias("hour"))
    linked = worked.groupBy("pin_code").agg(F.sum("hour.orders").alias("orders"), F.sort_array(F.collect_list("hour")).alias("hours"))
    return linked.withColumn("all", F.aggregate("hours", full, link)).select(
        "pin_code", "orders", "all.trips", (F.col("all.waited") / (60 * SECOND)).alias("waited_minutes")
    )
