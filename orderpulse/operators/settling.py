"""How a month's figures change after month end, while late events still arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.expressions import DELIVERED, PENDING, is_status, rounded_average, whole_minutes

FIGURES = ["orders", "delivered_orders", "minutes"]


def known_order_times(events: DataFrame) -> DataFrame:
    """What was known of each order's placement and delivery, and on which days.

    Columns: ``order_id, pending_ts, delivered_ts, from_day, until_day``.  A row holds for reports
    made at 00:00 of the days from ``from_day`` until just before ``until_day`` (null: from then on),
    from the events loaded before.  An order has a row for each change, so all report days are
    covered in one pass.  Windows see one row per order and day.
    """
    # a report at midnight knows the rows loaded before it, so a row counts from the next day on
    known = events.select("order_id", "status", "event_ts", F.date_add(F.to_date("loaded_at"), 1).alias("day"))
    along = Window.partitionBy("order_id").orderBy("day")
    placed = known.where(is_status(PENDING)).groupBy("order_id", "day").agg(F.min("event_ts").alias("ts"))
    earliest = placed.withColumn("pending_ts", F.min("ts").over(along)).withColumn("_before", F.lag("pending_ts").over(along))
    changed = earliest.where("_before is null or pending_ts < _before")
    placements = changed.select("order_id", "pending_ts", F.col("day").alias("_from"), F.lead("day").over(along).alias("_until"))

    delivered = known.where(is_status(DELIVERED)).groupBy("order_id", "event_ts").agg(F.min("day").alias("day"))
    matching = (F.col("event_ts") >= F.col("pending_ts")) & (F.col("_until").isNull() | (F.col("day") < F.col("_until")))
    found = placements.join(delivered, "order_id").where(matching).select(*placements.columns, F.greatest("day", "_from").alias("day"), "event_ts")
    start = placements.withColumns({"day": F.col("_from"), "event_ts": F.lit(None).cast("timestamp_ntz")})
    steps = start.unionByName(found).groupBy(*placements.columns, "day").agg(F.min("event_ts").alias("ts"))
    within = Window.partitionBy("order_id", "_from").orderBy("day")
    return steps.select(
        "order_id",
        "pending_ts",
        F.min("ts").over(within).alias("delivered_ts"),
        F.col("day").alias("from_day"),
        F.coalesce(F.lead("day").over(within), F.col("_until")).alias("until_day"),
    )


def monthly_figures_settling(events: DataFrame, days: int = 14) -> DataFrame:
    """Each month's figures as known 0 to ``days`` days after its end, and whether they are final.

    Columns: ``order_year, order_month, days_after, orders, delivered_orders, avg_time_to_deliver,
    settled``.  An order adds to the first day on which something holds and subtracts from the
    first day on which it no longer does; running totals over the few days then give all figures.
    """
    facts = known_order_times(events).withColumn("_minutes", whole_minutes("pending_ts", "delivered_ts"))
    month = [F.year("pending_ts").alias("order_year"), F.month("pending_ts").alias("order_month")]
    month_end = F.add_months(F.trunc(F.to_date("pending_ts"), "month"), 1)

    def days_after(day: str) -> Column:
        """The day after the last one stands for the whole log."""
        return F.least(F.greatest(F.datediff(day, month_end), F.lit(0)), F.lit(days + 1))

    end = F.when(F.col("until_day").isNull(), F.lit(days + 2)).otherwise(days_after("until_day"))
    steps = F.array(
        F.struct(days_after("from_day").alias("days_after"), F.lit(1).alias("sign")),
        F.struct(end.alias("days_after"), F.lit(-1).alias("sign")),
    )
    changes = facts.select(*month, "_minutes", F.inline(steps)).groupBy("order_year", "order_month", "days_after").agg(
        F.sum("sign").alias("orders"),
        F.sum(F.when(F.col("_minutes").isNotNull(), F.col("sign")).otherwise(0)).alias("delivered_orders"),
        F.sum(F.coalesce(F.col("_minutes"), F.lit(0)) * F.col("sign")).alias("minutes"),
    )
    grid = changes.select("order_year", "order_month").distinct().withColumn("days_after", F.explode(F.sequence(F.lit(0), F.lit(days + 1))))
    key = ["order_year", "order_month"]
    so_far = Window.partitionBy(*key).orderBy("days_after").rowsBetween(Window.unboundedPreceding, 0)
    totals = grid.join(changes, [*key, "days_after"], "left").select(
        *key, "days_after", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in FIGURES]
    )
    figures = totals.withColumn("avg_time_to_deliver", rounded_average(F.col("minutes"), F.col("delivered_orders")))
    shown = F.struct("orders", "delivered_orders", "avg_time_to_deliver")
    final = F.max(F.when(F.col("days_after") == days + 1, shown)).over(Window.partitionBy(*key))
    return figures.withColumn("_final", final).where((F.col("_final.orders") > 0) & (F.col("days_after") <= days)).select(
        *key, "days_after", "orders", "delivered_orders", "avg_time_to_deliver", shown.eqNullSafe(F.col("_final")).alias("settled")
    )
