"""Why delivery times changed between months, and when each PIN was slowest for a stretch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.orders import order_facts


def delivery_time_change_drivers(events: DataFrame) -> DataFrame:
    """What each PIN added to the change of the average delivery time since the month before.

    Columns: ``order_year, order_month, pin_code, speed_effect, mix_effect``.  ``speed_effect`` is the
    PIN's own change at its average share of the orders, and ``mix_effect`` the change of its share
    at how much slower than average it is.  Over a month's rows both add up to the change of the
    average.  Months whose previous month has no deliveries are left out; a null PIN is one of its own.
    """
    minutes = F.col("deliver_minutes")
    month = (F.col("order_year") * 12 + F.col("order_month") - 1).alias("month")
    cells = order_facts(events).where(minutes.isNotNull()).groupBy(month, "pin_code").agg(F.count(F.lit(1)).alias("n"), F.sum(minutes).alias("m"))
    none = F.lit(0).cast("long")
    now = cells.select("month", "pin_code", F.col("n").alias("n1"), F.col("m").alias("sum1"), none.alias("n0"), none.alias("sum0"))
    before = cells.select((F.col("month") + 1).alias("month"), "pin_code", none.alias("n1"), none.alias("sum1"), F.col("n").alias("n0"), F.col("m").alias("sum0"))
    columns = ["n1", "sum1", "n0", "sum0"]
    both = now.unionByName(before).groupBy("month", "pin_code").agg(*[F.sum(c).alias(c) for c in columns])
    totals = both.groupBy("month").agg(*[F.sum(c).alias(f"all_{c}") for c in columns]).where("all_n1 > 0 and all_n0 > 0")
    a1, a0 = F.try_divide(F.col("sum1"), F.col("n1")), F.try_divide(F.col("sum0"), F.col("n0"))
    known = both.join(totals, "month").withColumns({
        "a1": F.coalesce(a1, a0), "a0": F.coalesce(a0, a1), "s1": F.col("n1") / F.col("all_n1"), "s0": F.col("n0") / F.col("all_n0"),
        "usual": (F.col("all_sum1") / F.col("all_n1") + F.col("all_sum0") / F.col("all_n0")) / 2,
    })
    return known.select(
        F.floor(F.col("month") / 12).cast("int").alias("order_year"),
        (F.col("month") % 12 + 1).cast("int").alias("order_month"),
        "pin_code",
        ((F.col("a1") - F.col("a0")) * (F.col("s0") + F.col("s1")) / 2).alias("speed_effect"),
        ((F.col("s1") - F.col("s0")) * ((F.col("a0") + F.col("a1")) / 2 - F.col("usual"))).alias("mix_effect"),
    )


def pin_slowest_period(events: DataFrame, allowance: int = 10) -> DataFrame:
    """For each PIN, the unbroken run of orders that together took longest beyond what is usual.

    Columns: ``pin_code, usual_minutes, start_ts, end_ts, orders, excess_minutes``.  An order's excess
    is its delivery time minus the PIN's average and ``allowance``.  With running totals of the
    excess, the best run that ends at an order starts after the lowest total before it.  Totals and
    lowest values are taken per PIN and day and carried on by one row per day, so no task sorts all
    orders of a PIN.  Ties go to the run that starts first, then to the shortest.
    """
    delivered = order_facts(events).where("deliver_minutes is not null and pin_code is not null").select("pin_code", "order_id", "pending_ts", "deliver_minutes")
    usual = delivered.groupBy("pin_code").agg(F.sum("deliver_minutes").alias("_m"), F.count(F.lit(1)).alias("_n"))
    usual = usual.select("pin_code", F.expr("(2 * _m + _n) div (2 * _n)").alias("usual_minutes"))
    orders = delivered.join(usual, "pin_code").withColumn("_excess", F.col("deliver_minutes") - F.col("usual_minutes") - allowance).withColumn("_day", F.to_date("pending_ts"))

    day = ["pin_code", "_day"]
    within = Window.partitionBy(*day).orderBy("pending_ts", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("pin_code").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    # of each day: total, number of orders, and the lowest total before one of its orders, all from the day's start
    running = orders.withColumn("_total", F.sum("_excess").over(within)).withColumn("_nth", F.count(F.lit(1)).over(within))
    start = F.struct((F.col("_total") - F.col("_excess")).alias("total"), F.col("_nth").alias("nth"), F.col("pending_ts").alias("ts"))
    running = running.withColumn("_start", F.min(start).over(within))
    days = running.groupBy(*day).agg(F.sum("_excess").alias("_sum"), F.count(F.lit(1)).alias("_count"), F.min("_start").alias("_low"))
    days = days.withColumn("_sum_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).withColumn("_count_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))

    def from_first_day(start: str) -> Column:
        return F.struct((F.col(f"{start}.total") + F.col("_sum_before")).alias("total"), (F.col(f"{start}.nth") + F.col("_count_before")).alias("nth"), F.col(f"{start}.ts").alias("ts"))

    carried = days.withColumn("_low_before", F.min(from_first_day("_low")).over(earlier)).select(*day, "_sum_before", "_count_before", "_low_before")
    ends = running.join(carried, day).withColumn("_from", F.least(from_first_day("_start"), F.col("_low_before")))
    excess = F.col("_total") + F.col("_sum_before") - F.col("_from.total")
    last = F.col("_nth") + F.col("_count_before")
    best = F.min(F.struct((-excess).alias("less"), F.col("_from.nth").alias("first"), last.alias("last"), F.col("_from.ts").alias("start_ts"), F.col("pending_ts").alias("end_ts")))
    return ends.groupBy("pin_code", "usual_minutes").agg(best.alias("best")).where("best.less < 0").select(
        "pin_code", "usual_minutes", "best.start_ts", "best.end_ts", (F.col("best.last") - F.col("best.first") + 1).alias("orders"), (-F.col("best.less")).alias("excess_minutes")
    )
