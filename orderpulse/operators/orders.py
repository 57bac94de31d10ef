"""Per-order facts: order time, postal code, final partner and milestones.

An *order* is an ``order_id`` whatever its requestors.  All facts are built
from aggregates (min, max, count_if).  For the milestone chain and the
customer pairs, orders are first dealt to tasks of a bounded number of events.
An order id holding a huge share of the rows is left out of that and combined
map-side, so it reduces to one row per task before it crosses the network.

Milestones form a chain (accept >= order time, pickup >= accept, arrival >=
pickup; delivery >= order time).  The distinct times of those statuses are
gathered in the same aggregation and the chain is read off them, so the
log is scanned and shuffled once.  Only for orders with an outsized share
of the rows, each link joins the order to its events, spread over salt
buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.expressions import (
    ACCEPTED,
    ARRIVED,
    DELIVERED,
    PENDING,
    PICKED_UP,
    STATUS_COLUMNS,
    STATUSES,
    is_status,
    latest_partner_key,
    minutes_as_decimal,
    partner_from_key,
    whole_minutes,
)

ORDER_GROUP = ["pin_code", "partner_id", "order_month", "order_year"]


def order_summary(
    events: DataFrame, with_status_counts: bool = False, extra: list | None = None, copies: Column | None = None
) -> DataFrame:
    """One row per order_id with its order time, PIN and final partner.

    Columns: ``order_id, pending_ts, pin_code, final_partner`` (null when no
    event names a partner), when asked the 14 status event counts, and any
    ``extra`` aggregate columns, all computed in the same aggregation.
    A row counts as ``copies`` events (default: one).
    """
    aggs = [
        F.min(F.when(is_status(PENDING), F.col("event_ts"))).alias("pending_ts"),
        F.min("pin_code").alias("pin_code"),
        partner_from_key(F.min(latest_partner_key())).alias("final_partner"),
    ]
    if with_status_counts:
        if copies is None:
            aggs += [F.count_if(is_status(s)).alias(c) for s, c in zip(STATUSES, STATUS_COLUMNS)]
        else:
            aggs += [F.sum(F.when(is_status(s), copies).otherwise(0)).alias(c) for s, c in zip(STATUSES, STATUS_COLUMNS)]
    aggs += extra or []
    return events.groupBy("order_id").agg(*aggs)


def order_first_pending(events: DataFrame) -> DataFrame:
    """Order time: earliest PendingAssignment per order (orders without one are absent)."""
    return (
        events.filter(is_status(PENDING))
        .groupBy("order_id")
        .agg(F.min("event_ts").alias("pending_ts"))
    )


def order_pin(events: DataFrame) -> DataFrame:
    """Smallest non-null PIN string per order (null if all are null)."""
    return events.groupBy("order_id").agg(F.min("pin_code").alias("pin_code"))


def order_final_partner(events: DataFrame) -> DataFrame:
    """Partner on each order's latest partnered event; ties to the smallest string."""
    return (
        events.filter(F.col("partner_id").isNotNull() & (F.col("partner_id") != ""))
        .groupBy("order_id")
        .agg(partner_from_key(F.min(latest_partner_key())).alias("partner_id"))
    )


def keys_from_summary(summary: DataFrame) -> DataFrame:
    """Turn an :func:`order_summary` into report keys; drops orders without order time."""
    extra = [c for c in summary.columns if c not in ("order_id", "pending_ts", "pin_code", "final_partner")]
    return summary.filter(F.col("pending_ts").isNotNull()).select(
        "order_id",
        "pin_code",
        F.coalesce(F.col("final_partner"), F.lit("")).alias("partner_id"),
        "pending_ts",
        F.month("pending_ts").alias("order_month"),
        F.year("pending_ts").alias("order_year"),
        *extra,
    )


def order_keys(events: DataFrame) -> DataFrame:
    """Order time, month, year, PIN and final partner ('' if none) per placed order."""
    return keys_from_summary(order_summary(events))


# Heavy-order detection: a sample of this fraction of the rows is counted per
# order id; an order whose estimated row count reaches HOT_ORDER_ROWS is
# spread over salt buckets of about ROWS_PER_SALT_BUCKET rows each.
HOT_SAMPLE_FRACTION = 0.001
HOT_ORDER_ROWS = 2_000_000
ROWS_PER_SALT_BUCKET = 250_000
MAX_SALT_BUCKETS = 512
MAX_HOT_ORDERS = 1000

#: Rows that one task sorts to aggregate them by order, about.
ROWS_PER_TASK = 500_000


def sample_orders(
    events: DataFrame,
    hot_rows: int = HOT_ORDER_ROWS,
    fraction: float = HOT_SAMPLE_FRACTION,
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> tuple[DataFrame | None, int]:
    """Order ids with an outsized share of the rows, a salt-bucket count for each, and the estimated rows of all orders.

    Counts a fixed-seed sample of the order ids (one column is read) and
    keeps at most ``MAX_HOT_ORDERS`` ids whose estimated rows reach
    ``hot_rows``, so the result is small enough to broadcast by
    construction.  Orders beyond that cap are still computed exactly, just
    without salting.  The ids are None when no order is heavy.
    """
    sampled = events.select("order_id").sample(fraction=fraction, seed=17)
    min_sampled = max(1, int(hot_rows * fraction))
    total, *heavy = (
        sampled.rollup("order_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.grouping("order_id").alias("_all"))
        .filter((F.col("_n") >= min_sampled) | (F.col("_all") == 1))
        .orderBy(F.col("_all").desc(), F.col("_n").desc(), F.col("order_id"))
        .limit(MAX_HOT_ORDERS + 1)
        .collect()
    ) or [None]
    rows_of_all = int(total["_n"] / fraction) if total else 0
    if not heavy:
        return None, rows_of_all
    spark = events.sparkSession
    rows = [
        (r["order_id"], int(min(MAX_SALT_BUCKETS, max(2, -(-int(r["_n"] / fraction) // rows_per_bucket)))))
        for r in heavy
    ]
    return spark.createDataFrame(rows, "_hot_oid string, _buckets int"), rows_of_all


def heavy_orders(events: DataFrame, hot_rows: int = HOT_ORDER_ROWS, fraction: float = HOT_SAMPLE_FRACTION) -> DataFrame | None:
    """Only the heavy order ids of :func:`sample_orders`; None when there are none."""
    return sample_orders(events, hot_rows, fraction)[0]


def dealt_by_order(events: DataFrame, rows: int) -> DataFrame:
    """Bring each order's events into one task, with as many tasks as ``rows`` events need.

    Aggregations by order sort the rows of a task.  Dealt like this, a task's rows stay bounded
    however large the input splits are, and the aggregations need no further shuffle.
    """
    needed = -(-rows // ROWS_PER_TASK)
    if needed <= int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return events.repartition("order_id")
    return events.repartition(needed, "order_id")


def split_by_weight(events: DataFrame, heavy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The events of heavy orders, and all others."""
    is_heavy, listed = events["order_id"] == heavy["_hot_oid"], F.broadcast(heavy)
    return events.join(listed, is_heavy, "left_semi"), events.join(listed, is_heavy, "left_anti")


def _first_at_or_after(events: DataFrame, chain: DataFrame, anchor: str, targets: dict[str, str], heavy: DataFrame) -> DataFrame:
    """Add the earliest event of each target status at or after each heavy order's ``anchor``.

    Events are spread over salt buckets and the order's chain row is repeated once per bucket, so no
    single task joins a heavy order's events; a second ``min`` folds the buckets together.  A null
    anchor or no match gives null.
    """
    candidates = events.filter(F.col("status").isin(list(targets))).select(
        F.col("order_id").alias("_oid"), F.col("status").alias("_status"), F.col("event_ts").alias("_ts")
    )
    firsts = [F.min(F.when(F.col("_status") == s, F.col("_ts"))).alias(n) for s, n in targets.items()]
    buckets = F.broadcast(heavy)
    spread = candidates.join(buckets, candidates["_oid"] == buckets["_hot_oid"], "left").select(
        "_oid",
        "_status",
        "_ts",
        F.when(F.col("_buckets").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64("_ts", "_status"), F.col("_buckets")))
        .cast("int")
        .alias("_cand_salt"),
    )
    repeated = chain.join(buckets, chain["order_id"] == buckets["_hot_oid"], "left").select(
        *chain.columns,
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)).alias("_salt"),
    )
    condition = (
        (repeated["order_id"] == spread["_oid"])
        & (repeated["_salt"] == spread["_cand_salt"])
        & (spread["_ts"] >= repeated[anchor])
    )
    per_bucket = repeated.join(spread, condition, "left").groupBy(*chain.columns, "_salt").agg(*firsts)
    return per_bucket.groupBy(*chain.columns).agg(*[F.min(n).alias(n) for n in targets.values()])


# Statuses whose times the milestone chain needs, with the column that gathers them.
_CANDIDATES = {ACCEPTED: "_accepted", PICKED_UP: "_picked_up", ARRIVED: "_arrived", DELIVERED: "_delivered"}


def _chain_from_summary(summary: DataFrame) -> DataFrame:
    """Turn gathered times into the milestone chain."""

    def first_since(times: str, anchor: str) -> Column:
        return F.array_min(F.filter(times, lambda ts: ts >= F.col(anchor)))

    return (
        summary.withColumn("accepted_ts", first_since("_accepted", "pending_ts"))
        .withColumn("delivered_ts", first_since("_delivered", "pending_ts"))
        .withColumn("picked_up_ts", first_since("_picked_up", "accepted_ts"))
        .withColumn("arrived_ts", first_since("_arrived", "picked_up_ts"))
        .drop(*_CANDIDATES.values())
    )


def _salted_chain(events: DataFrame, anchors: DataFrame, heavy: DataFrame) -> DataFrame:
    """The milestone chain of heavy orders, link by link, each order spread over salt buckets."""
    chain = _first_at_or_after(events, anchors, "pending_ts", {ACCEPTED: "accepted_ts", DELIVERED: "delivered_ts"}, heavy)
    chain = _first_at_or_after(events, chain, "accepted_ts", {PICKED_UP: "picked_up_ts"}, heavy)
    return _first_at_or_after(events, chain, "picked_up_ts", {ARRIVED: "arrived_ts"}, heavy)


def order_chain(
    events: DataFrame,
    with_status_counts: bool = False,
    hot_rows: int = HOT_ORDER_ROWS,
    copies: Column | None = None,
    extra: list | None = None,
) -> DataFrame:
    """Report keys, any ``extra`` aggregates and the milestone chain of every placed order, in one pass.

    The distinct times of the few statuses that the chain needs are gathered in the same
    aggregation as the keys, in tasks of a bounded number of events.  Orders with an outsized share of the
    events (see :func:`sample_orders`) are left out of that pass and resolved by salted joins.
    """

    def keys(rows: DataFrame, *others: Column) -> DataFrame:
        return keys_from_summary(order_summary(rows, with_status_counts, [*(extra or []), *others], copies))

    times = [F.collect_set(F.when(is_status(status), F.col("event_ts"))).alias(name) for status, name in _CANDIDATES.items()]
    heavy, rows = sample_orders(events, hot_rows)
    if heavy is None:
        return _chain_from_summary(keys(dealt_by_order(events, rows), *times))
    large, others = split_by_weight(events, heavy)
    return _chain_from_summary(keys(dealt_by_order(others, rows), *times)).unionByName(_salted_chain(large, keys(large), heavy))


def order_milestones(events: DataFrame) -> DataFrame:
    """Pending, accepted, picked-up, arrived and delivered times per placed order."""
    return order_chain(events).select("order_id", "pending_ts", "accepted_ts", "picked_up_ts", "arrived_ts", "delivered_ts")


def stage_minutes(chain: DataFrame) -> DataFrame:
    """Add the four whole-minute stage durations (bigint) to a milestone chain."""
    return (
        chain.withColumn("accept_minutes", whole_minutes("pending_ts", "accepted_ts"))
        .withColumn("pickup_minutes", whole_minutes("accepted_ts", "picked_up_ts"))
        .withColumn("arrive_minutes", whole_minutes("picked_up_ts", "arrived_ts"))
        .withColumn("deliver_minutes", whole_minutes("pending_ts", "delivered_ts"))
    )


def order_facts(
    events: DataFrame, with_status_counts: bool = False, hot_rows: int = HOT_ORDER_ROWS, copies: Column | None = None
) -> DataFrame:
    """Keys, milestones and stage minutes of every placed order, one row each.

    The building block of every delivery report: ``order_id, pin_code,
    partner_id, pending_ts, order_month, order_year``, optionally the 14
    status counts, the milestone times and ``*_minutes`` durations.
    """
    return stage_minutes(order_chain(events, with_status_counts, hot_rows, copies))


def order_metrics(events: DataFrame) -> DataFrame:
    """Per-order stage durations, stored as whole minutes with two decimals."""
    facts = order_facts(events)
    return facts.select(
        "order_id",
        *ORDER_GROUP,
        minutes_as_decimal(F.col("accept_minutes")).alias("time_to_accept"),
        minutes_as_decimal(F.col("pickup_minutes")).alias("time_to_pickup"),
        minutes_as_decimal(F.col("arrive_minutes")).alias("time_to_arrive_at_doorstep"),
        minutes_as_decimal(F.col("deliver_minutes")).alias("time_to_deliver"),
    )


def attributed_events(events: DataFrame) -> DataFrame:
    """Every event of a placed order relabelled with its order's PIN, partner and period."""
    keys = order_keys(events).select("order_id", *ORDER_GROUP)
    return events.select("order_id", "status", "event_ts").join(keys, "order_id").select(
        "order_id", "status", "event_ts", *ORDER_GROUP
    )
