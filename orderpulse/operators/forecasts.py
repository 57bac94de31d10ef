"""Forecasts learned from the events before a moment: delivery minutes and orders per PIN and day."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.expressions import PENDING, is_status
from orderpulse.operators.orders import order_facts, order_keys

DEFAULT_CUTOFF = "2025-07-01 00:00:00"
#: A group's own average counts as much as the overall one when it has so many orders.
SHRINK_ORDERS = 50
#: A PIN's own weekly pattern counts as much as the common one when it has so many orders.
SHRINK_PATTERN = 200
_EFFECTS = ["pin_effect", "hour_effect"]


def _before(events: DataFrame, moment: str) -> DataFrame:
    return events.where(F.col("event_ts") < F.lit(moment).cast("timestamp_ntz"))


def placement_facts(events: DataFrame) -> DataFrame:
    """``order_id, pending_ts, pin, hour_of_week`` as told by the event that placed each order.

    If several events share the order time, the smallest PIN counts.
    """
    first = events.where(is_status(PENDING)).groupBy("order_id").agg(F.min(F.struct("event_ts", F.coalesce("pin_code", F.lit("")).alias("pin"))).alias("first"))
    at = F.col("first.event_ts")
    return first.select("order_id", at.alias("pending_ts"), F.col("first.pin").alias("pin"), (F.weekday(at) * 24 + F.hour(at)).alias("hour_of_week"))


def _effect(past: DataFrame, group: str, mean: float, name: str) -> DataFrame:
    """How far a group's orders lie from the mean, pulled towards 0 where they are few."""
    return past.groupBy(group).agg((F.sum(F.col("minutes") - mean) / (F.count(F.lit(1)) + SHRINK_ORDERS)).alias(name))


def delivery_time_forecast(events: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Expected minutes from order to delivery for every order placed at or after ``cutoff``.

    Columns: ``order_id, pending_ts, predicted_minutes, time_to_deliver`` (the true minutes, null if
    undelivered).  A linear regression on how slow the PIN and the hour of the week were, learned
    from the events before ``cutoff`` alone.  A prediction uses only the event that placed the order.
    Without past deliveries it is null.
    """
    earlier = _before(events, cutoff)
    delivered = order_facts(earlier).where("deliver_minutes is not null").select("order_id", F.col("deliver_minutes").cast("double").alias("minutes"))
    past = placement_facts(earlier).join(delivered, "order_id")
    truth = order_facts(events).select("order_id", F.col("deliver_minutes").alias("time_to_deliver"))
    new = placement_facts(events).where(F.col("pending_ts") >= F.lit(cutoff).cast("timestamp_ntz")).join(truth, "order_id")
    mean = past.agg(F.avg("minutes")).first()[0]
    if mean is None:
        return new.select("order_id", "pending_ts", F.lit(None).cast("double").alias("predicted_minutes"), "time_to_deliver")
    effects = {"pin": _effect(past, "pin", mean, "pin_effect"), "hour_of_week": _effect(past, "hour_of_week", mean, "hour_effect")}

    def described(orders: DataFrame) -> DataFrame:
        for group, effect in effects.items():
            orders = orders.join(effect, group, "left")
        return VectorAssembler(inputCols=_EFFECTS, outputCol="features").transform(orders.fillna(0.0, _EFFECTS))

    model = LinearRegression(labelCol="minutes", predictionCol="predicted", regParam=0.1, elasticNetParam=0.0, solver="normal").fit(described(past))
    return model.transform(described(new)).select(
        "order_id", "pending_ts", F.greatest(F.col("predicted"), F.lit(0.0)).alias("predicted_minutes"), "time_to_deliver"
    )


def _per_weekday(first: Column, last: Column, weekday: Column) -> Column:
    """How many days from ``first`` to ``last`` fall on a weekday (0: Monday)."""
    length = F.datediff(last, first) + 1
    offset = F.pmod(weekday - F.weekday(first), F.lit(7))
    return F.greatest(F.floor((length - offset + 6) / 7), F.lit(0))


def pin_demand_forecast(events: DataFrame, start: str = DEFAULT_CUTOFF[:10], days: int = 7) -> DataFrame:
    """Expected and true number of orders per PIN and day, for ``days`` days from ``start``.

    Columns: ``pin_code, day, predicted_orders, actual_orders``.  A PIN's daily average is spread
    over the week by its own pattern, pulled towards the pattern of all PINs where its orders are
    few.  Learned from the events before ``start`` alone; every PIN with an order there has a row
    for each day.
    """
    orders = order_keys(_before(events, f"{start} 00:00:00")).select("pin_code", F.to_date("pending_ts").alias("day"))
    span = orders.agg(F.min("day").alias("first"))
    counts = orders.where("pin_code is not null").groupBy("pin_code", F.weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("n"))
    first_day = span.first()["first"] or dt.date.fromisoformat(start)
    first, last = F.lit(first_day), F.date_sub(F.lit(start).cast("date"), 1)
    past_days = max(1, (dt.date.fromisoformat(start) - first_day).days)

    common = orders.groupBy(F.weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("all_n"))
    week = events.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday")).join(common, "weekday", "left").fillna(0, ["all_n"])
    per_day = F.col("all_n") / F.greatest(_per_weekday(first, last, F.col("weekday")), F.lit(1))
    week = week.select("weekday", per_day.alias("rate"))
    average = week.agg(F.avg("rate")).first()[0] or 1.0

    pins = counts.groupBy("pin_code").agg(F.sum("n").alias("total"))
    ahead = pins.select("pin_code", "total", F.explode(F.sequence(F.lit(start).cast("date"), F.date_add(F.lit(start).cast("date"), days - 1))).alias("day"))
    ahead = ahead.withColumn("weekday", F.weekday("day")).join(counts, ["pin_code", "weekday"], "left").join(F.broadcast(week), "weekday")
    daily = F.col("total") / F.lit(past_days)
    own = F.coalesce(F.col("n"), F.lit(0)) / F.greatest(_per_weekday(first, last, F.col("weekday")), F.lit(1))
    trust = F.col("total") / (F.col("total") + SHRINK_PATTERN)
    predicted = trust * own + (1 - trust) * daily * F.col("rate") / F.lit(average)
    actual = order_keys(events).groupBy("pin_code", F.to_date("pending_ts").alias("day")).agg(F.count(F.lit(1)).alias("actual_orders"))
    return ahead.select("pin_code", "day", predicted.cast("double").alias("predicted_orders")).join(actual, ["pin_code", "day"], "left").fillna(0, ["actual_orders"])
