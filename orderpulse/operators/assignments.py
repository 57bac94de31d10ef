"""Who held an order and when: answers to each assignment request, and partners' open orders.

Both questions match events to the interval that the latest earlier event opened.  The interval's
number is a running count of opening events, carried from day to day (see
:func:`~orderpulse.operators.sequences.running_total`), so no task sorts all events of an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.expressions import ACCEPTED, CANCELLED, DELIVERED, DROPPED, PENDING, RETURNED, has_partner, is_status, rounded_percentage, whole_minutes
from orderpulse.operators.sequences import running_total


def assignment_rounds(events: DataFrame) -> DataFrame:
    """Each request for a partner with the acceptance that answered it.

    A round starts at each distinct time of an order's PendingAssignment events and ends just
    before the next.  Columns: ``order_id, round`` (from 1), ``pending_ts, accepted_ts`` (first
    Accepted of the round), ``partner_id`` (on that event; '' if none), ``minutes_to_accept`` and
    ``dropped`` (given back after the acceptance, within the round).
    """
    accepted, dropped = is_status(ACCEPTED), is_status(DROPPED)
    moments = events.where(F.col("status").isin(PENDING, ACCEPTED, DROPPED)).groupBy("order_id", "event_ts").agg(
        F.max(is_status(PENDING).cast("int")).alias("opens"),
        F.max(accepted).alias("accepts"),
        F.min(F.when(accepted & has_partner(), F.col("partner_id"))).alias("partner"),
        F.max(dropped).alias("drops"),
    )
    accept = F.struct(F.col("event_ts").alias("ts"), F.coalesce("partner", F.lit("")).alias("partner"))
    rounds = running_total(moments, "order_id", "event_ts", "opens", "round").where("round > 0").groupBy("order_id", "round").agg(
        F.min("event_ts").alias("pending_ts"),
        F.min(F.when(F.col("accepts"), accept)).alias("first"),
        F.max(F.when(F.col("drops"), F.col("event_ts"))).alias("last_drop"),
    )
    answered = rounds.withColumn("accepted_ts", F.col("first.ts"))
    return answered.select(
        "order_id",
        F.col("round").cast("int").alias("round"),
        "pending_ts",
        "accepted_ts",
        F.coalesce("first.partner", F.lit("")).alias("partner_id"),
        whole_minutes("pending_ts", "accepted_ts").alias("minutes_to_accept"),
        F.coalesce(F.col("last_drop") >= F.col("accepted_ts"), F.lit(False)).alias("dropped"),
    )


def partner_response_times(events: DataFrame) -> DataFrame:
    """How fast each partner answers requests, and how often it gives the order back, per month.

    Counts the :func:`assignment_rounds` that the partner answered, in the month of the request.
    Columns: ``partner_id, request_year, request_month, rounds_answered``, the nearest-rank median
    ``median_minutes_to_accept``, and ``dropped_percentage``.
    """
    answered = assignment_rounds(events).where("partner_id != ''")
    return answered.groupBy("partner_id", F.year("pending_ts").alias("request_year"), F.month("pending_ts").alias("request_month")).agg(
        F.count(F.lit(1)).alias("rounds_answered"),
        F.expr("percentile_disc(0.5) within group (order by minutes_to_accept)").cast("long").alias("median_minutes_to_accept"),
        rounded_percentage(F.count_if("dropped"), F.count(F.lit(1))).alias("dropped_percentage"),
    )


def holding_intervals(events: DataFrame) -> DataFrame:
    """``order_id, partner_id, start_ts, end_ts``: when a partner held an order.

    A partner holds an order from accepting it until another acceptance, a Delivered, Returned or
    Cancelled event or the order's last event, whichever comes first.  Empty intervals are left out.
    """
    accepting = F.when(is_status(ACCEPTED) & has_partner(), F.col("partner_id"))
    moments = events.groupBy("order_id", "event_ts").agg(
        F.min(accepting).alias("partner_id"), F.max(F.col("status").isin(DELIVERED, RETURNED, CANCELLED)).alias("closes")
    )
    # closing events can be missing, so the order's last event closes too
    last = events.groupBy("order_id").agg(F.max("event_ts").alias("event_ts")).withColumns({"partner_id": F.lit(None).cast("string"), "closes": F.lit(True)})
    marks = moments.where("partner_id is not null or closes").unionByName(last).withColumn("opens", F.col("partner_id").isNotNull().cast("int"))
    numbered = running_total(marks, "order_id", "event_ts", "opens", "nth")
    # an acceptance opens its own interval and closes the one before
    start = F.struct(F.col("nth"), "partner_id", F.when(F.col("opens") == 1, F.col("event_ts")).alias("start_ts"), F.when(F.col("closes"), F.col("event_ts")).alias("end_ts"))
    before = F.struct((F.col("nth") - 1).alias("nth"), F.lit(None).cast("string").alias("partner_id"), F.lit(None).cast("timestamp_ntz").alias("start_ts"), F.col("event_ts").alias("end_ts"))
    sides = F.when(F.col("opens") == 1, F.array(start, before)).otherwise(F.array(start))
    held = numbered.select("order_id", F.inline(sides)).groupBy("order_id", "nth").agg(
        F.max("partner_id").alias("partner_id"), F.min("start_ts").alias("start_ts"), F.min("end_ts").alias("end_ts")
    )
    return held.where("start_ts < end_ts").drop("nth")


def _hour(ts: str) -> Column:
    """First instant of the hour, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def partner_concurrent_orders(events: DataFrame) -> DataFrame:
    """``partner_id, hour_start, max_orders``: the most orders a partner held at once in each hour.

    A sweep over the starts and ends of :func:`holding_intervals`.  Running totals stay within a
    partner's hour; one row per hour carries them on, also over hours without any event.  Hours in
    which the partner held nothing are absent.
    """
    change = F.array(F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("change")), F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("change")))
    changes = holding_intervals(events).select("partner_id", F.inline(change)).groupBy("partner_id", "ts").agg(F.sum("change").alias("change"))
    inside = Window.partitionBy("partner_id", "hour_start").orderBy("ts")
    hours = changes.withColumn("hour_start", _hour("ts")).withColumn("_level", F.sum("change").over(inside)).groupBy("partner_id", "hour_start").agg(
        F.sum("change").alias("_change"), F.max("_level").alias("_peak"), F.min("ts").alias("_first")
    )
    along = Window.partitionBy("partner_id").orderBy("hour_start")
    before = F.coalesce(F.sum("_change").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = hours.select("*", before.alias("_before"), F.lead("hour_start").over(along).alias("_next"))
    # what was held before the hour counts in it, unless the first change comes with the hour itself
    peak = F.greatest(F.col("_before") + F.col("_peak"), F.when(F.col("_first") > F.col("hour_start"), F.col("_before")))
    after, hour = F.col("_before") + F.col("_change"), F.expr("interval 1 hour")
    busy = carried.select("partner_id", "hour_start", peak.alias("max_orders"))
    quiet = carried.where((after > 0) & (F.col("_next") > F.col("hour_start") + hour)).select(
        "partner_id", F.explode(F.sequence(F.col("hour_start") + hour, F.col("_next") - hour, hour)).alias("hour_start"), after.alias("max_orders")
    )
    return busy.where("max_orders > 0").unionByName(quiet)
