"""Operational analytics built on the per-order facts.

Trends, workload, demand, cohorts, percentiles, rankings and process views.
Aggregations are map-side combined; windows only partition by keys whose
groups are small by construction (a PIN's partners, a requestor's months)
or split a skewed key by time first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.expressions import (
    ACCEPTED,
    CANCELLED,
    DELIVERED,
    FAILED,
    RETURNED,
    has_partner,
    is_status,
    round_half_away,
    rounded_average,
    rounded_percentage,
)
from orderpulse.operators.orders import order_chain, stage_minutes
from orderpulse.operators.sequences import consecutive_pairs


def order_outcomes(events: DataFrame) -> DataFrame:
    """Placed orders with keys, milestone minutes and outcome flags, one row each."""
    flags = {"cancelled_events": CANCELLED, "failed_events": FAILED, "delivered_events": DELIVERED, "returned_events": RETURNED}
    return stage_minutes(order_chain(events, extra=[F.count_if(is_status(status)).alias(name) for name, status in flags.items()]))


def pin_monthly_delivery_time(facts: DataFrame) -> DataFrame:
    """Orders, delivered orders and average minutes to deliver per PIN and month."""
    agg = facts.groupBy("pin_code", "order_month", "order_year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("deliver_minutes").alias("delivered_orders"),
        F.sum("deliver_minutes").alias("_s"),
    )
    return agg.select(
        "pin_code", "order_month", "order_year", "orders", "delivered_orders",
        rounded_average(F.col("_s"), F.col("delivered_orders")).alias("avg_time_to_deliver"),
    )


def partner_performance(facts: DataFrame) -> DataFrame:
    """Per non-empty final partner: orders, delivered, failed and average stage minutes."""
    agg = facts.filter(F.col("partner_id") != "").groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("deliver_minutes").alias("delivered_orders"),
        F.count_if(F.col("failed_events") > 0).alias("failed_orders"),
        F.sum("accept_minutes").alias("_sa"),
        F.count("accept_minutes").alias("_na"),
        F.sum("deliver_minutes").alias("_sd"),
    )
    return agg.select(
        "partner_id", "orders", "delivered_orders", "failed_orders",
        rounded_average(F.col("_sa"), F.col("_na")).alias("avg_time_to_accept"),
        rounded_average(F.col("_sd"), F.col("delivered_orders")).alias("avg_time_to_deliver"),
    )


def monthly_kpi_trend(facts: DataFrame) -> DataFrame:
    """Platform trend per month of order time."""
    agg = facts.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("deliver_minutes").alias("delivered_orders"),
        F.count_if(F.col("cancelled_events") > 0).alias("cancelled_orders"),
        F.sum("deliver_minutes").alias("_s"),
    )
    return agg.select(
        "order_year", "order_month", "orders", "delivered_orders", "cancelled_orders",
        rounded_percentage(F.col("cancelled_orders"), F.col("orders")).alias("cancellation_rate"),
        rounded_average(F.col("_s"), F.col("delivered_orders")).alias("avg_time_to_deliver"),
    )


def sla_breached_orders(facts: DataFrame, max_minutes: int = 45) -> DataFrame:
    """Orders whose delivery took longer than ``max_minutes``."""
    return facts.filter(F.col("deliver_minutes") > F.lit(max_minutes)).select(
        "order_id", "pin_code", "partner_id", "order_month", "order_year",
        F.col("deliver_minutes").alias("time_to_deliver"),
    )


def top_partners_per_pin(facts: DataFrame, top: int = 3) -> DataFrame:
    """Top partners per PIN by delivered orders credited to them."""
    counts = (
        facts.filter((F.col("partner_id") != "") & F.col("deliver_minutes").isNotNull())
        .groupBy("pin_code", "partner_id")
        .agg(F.count(F.lit(1)).alias("delivered_orders"))
    )
    window = Window.partitionBy("pin_code").orderBy(F.col("delivered_orders").desc(), F.col("partner_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= top)
    return ranked.select("pin_code", "rank", "partner_id", "delivered_orders")


def top_requestors(events: DataFrame, top: int = 100) -> DataFrame:
    """The customers with the most distinct orders, ranked without ties."""
    pairs = events.select("requestor_id", "order_id").distinct()
    counts = pairs.groupBy("requestor_id").agg(F.count(F.lit(1)).alias("total_orders_placed"))
    leaders = counts.orderBy(F.col("total_orders_placed").desc(), F.col("requestor_id").asc()).limit(top)
    window = Window.orderBy(F.col("total_orders_placed").desc(), F.col("requestor_id").asc())
    # The window sees at most `top` rows, already reduced by the global top-k.
    return leaders.select(F.row_number().over(window).alias("rank"), "requestor_id", "total_orders_placed")


def delivery_time_percentiles(facts: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of delivery minutes per PIN.

    ``percentile_disc`` returns the first value whose cumulative share
    reaches p, i.e. position ceil(p * n); its buffer is a value -> count map
    combined map-side, so a busy PIN never gathers its rows in one task.
    """
    delivered = facts.filter(F.col("deliver_minutes").isNotNull())
    return delivered.groupBy("pin_code").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.expr("percentile_disc(0.5) within group (order by deliver_minutes)").cast("long").alias("p50_minutes"),
        F.expr("percentile_disc(0.9) within group (order by deliver_minutes)").cast("long").alias("p90_minutes"),
    )


def delivery_time_percentiles_approx(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per PIN (rank error 1/accuracy)."""
    delivered = facts.filter(F.col("deliver_minutes").isNotNull())
    agg = delivered.groupBy("pin_code").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx("deliver_minutes", [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select(
        "pin_code", "delivered_orders",
        F.col("_p")[0].cast("long").alias("p50_minutes"),
        F.col("_p")[1].cast("long").alias("p90_minutes"),
    )


def distinct_requestors_per_pin_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and exact rows per event PIN."""
    return events.filter(F.col("pin_code").isNotNull()).groupBy("pin_code").agg(
        F.approx_count_distinct("requestor_id", rsd).alias("requestors"),
        F.count(F.lit(1)).alias("events"),
    )


def delivery_statistics_rollup(facts: DataFrame) -> DataFrame:
    """Orders, delivered events and delivery minutes per month and PIN, with subtotals."""
    agg = facts.groupingSets(
        [["order_year", "order_month", "pin_code"], ["order_year", "order_month"], []],
        "order_year", "order_month", "pin_code",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("delivered_events").alias("delivered_events"),
        F.sum("deliver_minutes").alias("_s"),
        F.count("deliver_minutes").alias("_n"),
    )
    level = F.when(F.col("_gid") == 0, "pin").when(F.col("_gid") == 1, "month").otherwise("all")
    return agg.select(
        level.alias("level"), "order_year", "order_month", "pin_code", "orders",
        F.coalesce(F.col("delivered_events"), F.lit(0)).cast("long").alias("delivered_events"),
        rounded_average(F.col("_s"), F.col("_n")).alias("avg_time_to_deliver"),
    )


def partner_daily_workload(events: DataFrame) -> DataFrame:
    """Per partner on the event and calendar day: acceptances and distinct orders."""
    accepted = events.filter(is_status(ACCEPTED) & has_partner())
    return accepted.groupBy("partner_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("acceptances"), F.count_distinct("order_id").alias("orders")
    )


# Statuses after which a partner is free to take another order.
PARTNER_FREE_STATUSES = [DELIVERED, RETURNED, CANCELLED]


def partner_idle_time(events: DataFrame) -> DataFrame:
    """Per partner and day: gaps between finishing one order and accepting the next.

    A partner's steps are its Accepted events and the events that free it
    (Delivered, Returned, Cancelled), repeated rows collapsed, ordered by
    time with a finish before an acceptance at the same instant.  An idle
    gap is a finish directly followed by the acceptance of another order on
    the same calendar day; gaps across midnight are off time, not idle time.
    Neighbours are found per partner and hour (see
    :mod:`orderpulse.operators.sequences`), so a busy partner is not sorted
    in one task.  Returns ``partner_id, day, idle_gaps, avg_idle_minutes,
    max_idle_minutes``.
    """
    kind = F.when(is_status(ACCEPTED), F.lit(1)).otherwise(F.lit(0))
    steps = (
        events.filter(has_partner() & F.col("status").isin(ACCEPTED, *PARTNER_FREE_STATUSES))
        .select("partner_id", "event_ts", kind.alias("kind"), "order_id")
        .distinct()
        .withColumn("step", F.struct("event_ts", "kind", "order_id"))
    )
    pairs = consecutive_pairs(
        steps, "partner_id", ["event_ts", "kind", "order_id"], "step", bucket=F.date_trunc("hour", "event_ts")
    )
    gap_us = F.expr("(to_value.event_ts - from_value.event_ts) div interval '0.000001' second")
    idle = pairs.filter(
        (F.col("from_value.kind") == 0)
        & (F.col("to_value.kind") == 1)
        & (F.col("from_value.order_id") != F.col("to_value.order_id"))
        & (F.to_date("from_value.event_ts") == F.to_date("to_value.event_ts"))
    ).select("partner_id", F.to_date("from_value.event_ts").alias("day"), gap_us.alias("_us"))
    minute = 60_000_000
    agg = idle.groupBy("partner_id", "day").agg(
        F.count(F.lit(1)).alias("idle_gaps"), F.sum("_us").alias("_s"), F.max("_us").alias("_m")
    )
    return agg.select(
        "partner_id",
        "day",
        "idle_gaps",
        round_half_away(F.col("_s"), F.col("idle_gaps") * F.lit(minute)).cast("decimal(12,2)").alias("avg_idle_minutes"),
        round_half_away(F.col("_m"), F.lit(minute)).cast("decimal(12,2)").alias("max_idle_minutes"),
    )


def hourly_demand(keys: DataFrame) -> DataFrame:
    """Orders per PIN and hour of day of order time, with the PIN's share."""
    counts = keys.groupBy("pin_code", F.hour("pending_ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    # At most 24 rows per PIN reach this window.
    total = F.sum("orders").over(Window.partitionBy("pin_code"))
    return counts.withColumn("share", F.col("orders") / total)


def requestor_monthly_cohorts(pairs: DataFrame) -> DataFrame:
    """Active customers per first-order month and months since it."""
    placed = pairs.filter(F.col("pending_ts").isNotNull())
    active = placed.select("requestor_id", F.trunc(F.to_date("pending_ts"), "month").alias("month")).distinct()
    cohorts = active.groupBy("requestor_id").agg(F.min("month").alias("cohort"))
    joined = active.join(cohorts, "requestor_id")
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    ).cast("int")
    return joined.groupBy(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), months_since.alias("months_since")
    ).agg(F.count(F.lit(1)).alias("requestors"))


def requestor_order_gaps(pairs: DataFrame) -> DataFrame:
    """Order count, average and largest gap in hours between consecutive orders.

    Sorted gaps telescope, so the average is (last - first) / (n - 1) and
    needs only min, max and count.  The largest gap comes from neighbour
    pairs found per requestor and day (see
    :mod:`orderpulse.operators.sequences`), so a bulk customer's orders are
    never sorted in a single task.
    """
    placed = pairs.filter(F.col("pending_ts").isNotNull()).select("requestor_id", "order_id", "pending_ts")
    totals = placed.groupBy("requestor_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("pending_ts").alias("_first"), F.max("pending_ts").alias("_last")
    )
    gaps = (
        consecutive_pairs(placed, "requestor_id", ["pending_ts", "order_id"], "pending_ts")
        .withColumn("_gap", F.expr("(to_value - from_value) div interval '0.000001' second"))
        .groupBy("requestor_id")
        .agg(F.max("_gap").alias("_max_gap"))
    )
    span = F.expr("(_last - _first) div interval '0.000001' second")
    hour = 3_600_000_000
    return totals.join(gaps, "requestor_id", "left").select(
        "requestor_id",
        F.col("orders").cast("long").alias("orders"),
        F.when(F.col("orders") > 1, round_half_away(span, (F.col("orders") - 1) * F.lit(hour)))
        .cast("decimal(12,2)")
        .alias("avg_gap_hours"),
        F.when(F.col("orders") > 1, round_half_away(F.col("_max_gap"), F.lit(hour)))
        .cast("decimal(12,2)")
        .alias("max_gap_hours"),
    )


def status_transition_counts(events: DataFrame) -> DataFrame:
    """Counts of each status directly followed by another within an order.

    Rows of an order are ordered by (event_ts, status); repeated rows give a
    status followed by itself.  Neighbours are found per order and day, so a
    huge order id is split by day (see :mod:`orderpulse.operators.sequences`).
    """
    pairs = consecutive_pairs(events, "order_id", ["event_ts", "status"], "status")
    return pairs.groupBy(F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def partner_reassignment_flows(events: DataFrame) -> DataFrame:
    """Handoffs between consecutive accepting partners of an order (repeated rows collapse)."""
    accepts = events.filter(is_status(ACCEPTED) & has_partner()).select("order_id", "event_ts", "partner_id").distinct()
    steps = consecutive_pairs(accepts, "order_id", ["event_ts", "partner_id"], "partner_id").filter(
        F.col("from_value") != F.col("to_value")
    )
    return steps.groupBy(F.col("from_value").alias("from_partner_id"), F.col("to_value").alias("to_partner_id")).agg(
        F.count(F.lit(1)).alias("handoffs"), F.count_distinct("order_id").alias("orders")
    )


def order_path_variants(events: DataFrame) -> DataFrame:
    """How many orders follow each distinct sequence of statuses (repeats collapsed)."""
    distinct_steps = events.select("order_id", "event_ts", "status").distinct()
    per_order = distinct_steps.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("event_ts", "status"))).alias("_steps")
    )
    changes = F.filter("_steps", lambda s, i: (i == 0) | (s["status"] != F.get("_steps", i - 1)["status"]))
    paths = per_order.select(F.transform(changes, lambda s: s["status"]).alias("path"))
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("orders")).select(
        "path", F.size("path").alias("steps"), "orders"
    )


def stage_duration_histogram(facts: DataFrame, width: int = 5, cap: int = 120) -> DataFrame:
    """Orders per five-minute bucket of each stage duration; 120+ share one bucket."""
    stages = facts.select(
        F.explode(
            F.array(
                F.struct(F.lit("accept").alias("stage"), F.col("accept_minutes").alias("m")),
                F.struct(F.lit("pickup").alias("stage"), F.col("pickup_minutes").alias("m")),
                F.struct(F.lit("arrive").alias("stage"), F.col("arrive_minutes").alias("m")),
                F.struct(F.lit("deliver").alias("stage"), F.col("deliver_minutes").alias("m")),
            )
        ).alias("s")
    ).select("s.stage", "s.m").filter(F.col("m").isNotNull())
    bucket = F.when(F.col("m") >= cap, F.lit(cap)).otherwise(F.floor(F.col("m") / width) * width).cast("int")
    return stages.groupBy("stage", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("orders"))


def pin_partner_coverage(keys: DataFrame) -> DataFrame:
    """Per PIN and month: orders, distinct partners, unassigned orders and top share."""
    per_partner = keys.groupBy("pin_code", "order_month", "order_year", "partner_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    named = F.col("partner_id") != ""
    agg = per_partner.groupBy("pin_code", "order_month", "order_year").agg(
        F.sum("_n").alias("orders"),
        F.count_if(named).alias("partners"),
        F.coalesce(F.sum(F.when(~named, F.col("_n"))), F.lit(0)).alias("unassigned_orders"),
        F.coalesce(F.max(F.when(named, F.col("_n"))), F.lit(0)).alias("_top"),
    )
    return agg.select(
        "pin_code", "order_month", "order_year",
        F.col("orders").cast("long").alias("orders"),
        F.col("partners").cast("long").alias("partners"),
        F.col("unassigned_orders").cast("long").alias("unassigned_orders"),
        (F.col("_top") / F.col("orders")).cast("double").alias("top_partner_share"),
    )


def delivery_funnel(facts: DataFrame) -> DataFrame:
    """Per PIN: placed orders and how many reach each milestone."""
    agg = facts.groupBy("pin_code").agg(
        F.count(F.lit(1)).alias("placed"),
        F.count("accepted_ts").alias("accepted"),
        F.count("picked_up_ts").alias("picked_up"),
        F.count("arrived_ts").alias("arrived"),
        F.count("delivered_ts").alias("delivered"),
    )
    return agg.withColumn("delivered_rate", rounded_percentage(F.col("delivered"), F.col("placed")))


def order_event_history(events: DataFrame) -> DataFrame:
    """One row per order with its full, time-ordered event history."""
    item = F.struct("event_ts", "status", "partner_id", "pin_code", "requestor_id")
    agg = events.groupBy("order_id").agg(
        F.sort_array(F.collect_list(item)).alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return agg.select(
        "order_id", F.size("events").cast("long").alias("event_count"), "first_event_ts", "last_event_ts", "events"
    )


def pin_failure_hotspots(facts: DataFrame) -> DataFrame:
    """Per PIN and month: placed orders and the share that failed or came back.

    An order counts as failed when it has a DeliveryFailed or a Returned
    event.  ``failure_rate`` is a percentage rounded half away from zero.
    """
    failed = (F.col("failed_events") > 0) | (F.col("returned_events") > 0)
    agg = facts.groupBy("pin_code", "order_month", "order_year").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(failed).alias("failed_orders")
    )
    return agg.withColumn("failure_rate", rounded_percentage(F.col("failed_orders"), F.col("orders")))


def partner_stage_time_trend(facts: DataFrame) -> DataFrame:
    """Per non-empty final partner and month of order: orders and average accept and pickup minutes."""
    agg = facts.filter(F.col("partner_id") != "").groupBy("partner_id", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("accept_minutes").alias("_sa"),
        F.count("accept_minutes").alias("_na"),
        F.sum("pickup_minutes").alias("_sp"),
        F.count("pickup_minutes").alias("_np"),
    )
    return agg.select(
        "partner_id", "order_year", "order_month", "orders",
        rounded_average(F.col("_sa"), F.col("_na")).alias("avg_time_to_accept"),
        rounded_average(F.col("_sp"), F.col("_np")).alias("avg_time_to_pickup"),
    )


def requestor_churn_risk(pairs: DataFrame, as_of: str, factor: int = 3) -> DataFrame:
    """Customers whose time since their last order exceeds ``factor`` times their usual gap.

    ``pairs`` should hold only what had happened by ``as_of`` (see
    :func:`orderpulse.operators.time_travel.events_as_of`).  The usual gap
    is the average gap between consecutive order times, (last - first) /
    (n - 1), so customers need at least two placed orders.  Hours are
    rounded half away from zero to two places; the comparison itself is
    exact, in microseconds.
    """
    placed = pairs.filter(F.col("pending_ts").isNotNull())
    agg = placed.groupBy("requestor_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("pending_ts").alias("_first"), F.max("pending_ts").alias("last_order_ts")
    ).filter(F.col("orders") >= 2)
    with_times = agg.withColumn("_as_of", F.lit(as_of).cast("timestamp_ntz")).select(
        "requestor_id",
        "orders",
        "last_order_ts",
        F.expr("(last_order_ts - _first) div interval '0.000001' second").alias("_span"),
        F.expr("(_as_of - last_order_ts) div interval '0.000001' second").alias("_since"),
    )
    hour = 3_600_000_000
    exact = "decimal(38,0)"  # microseconds times orders can pass the range of a long
    flagged = with_times.filter(F.col("_since").cast(exact) * (F.col("orders") - 1) > F.lit(factor) * F.col("_span").cast(exact))
    return flagged.select(
        "requestor_id",
        F.col("orders").cast("long").alias("orders"),
        "last_order_ts",
        round_half_away(F.col("_span"), (F.col("orders") - 1) * F.lit(hour)).cast("decimal(12,2)").alias("avg_gap_hours"),
        round_half_away(F.col("_since"), F.lit(hour)).cast("decimal(12,2)").alias("hours_since_last"),
    )
