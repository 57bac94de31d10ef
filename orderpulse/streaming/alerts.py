"""Live alerts for placed orders that nobody answered in time.

Each batch stores, for every order it touches, the earliest placement, the PIN and the times of the
other events that it brings.  These add up over batches in any order, so a batch judges its orders
anew from all that is stored about them, and a late event can add, change or withdraw an alert.

An order is late when its answer is missing or came after the deadline.  Only alerts whose deadline
has passed by the latest event time seen are shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.expressions import PENDING, is_status
from orderpulse.sources.tables import partition_values, table_path
from orderpulse.streaming.reports import run_to_end, write_by_order

_TIMES = "order_id string, pin_code string, pending_ts timestamp_ntz, others array<timestamp_ntz>, latest timestamp_ntz, batch_id int, order_part int"
_ALERTS = "order_id string, pin_code string, pending_ts timestamp_ntz, answered_ts timestamp_ntz, late boolean, batch_id int, order_part int"


def _deadline(max_wait_minutes: int) -> Column:
    return F.col("pending_ts") + F.make_dt_interval(mins=F.lit(max_wait_minutes))


def _order_times(events: DataFrame) -> DataFrame:
    """What a batch says about each of its orders."""
    placing = F.coalesce(is_status(PENDING), F.lit(False))
    return events.groupBy("order_id").agg(
        F.min("pin_code").alias("pin_code"),
        F.min(F.when(placing, F.col("event_ts"))).alias("pending_ts"),
        F.collect_set(F.when(~placing, F.col("event_ts"))).alias("others"),
        F.max("event_ts").alias("latest"),
    )


def _judged(times: DataFrame, max_wait_minutes: int) -> DataFrame:
    """Each order's placement, its answer and whether that is late, from the rows of all batches."""
    orders = times.groupBy("order_id").agg(
        F.min("pin_code").alias("pin_code"),
        F.min("pending_ts").alias("pending_ts"),
        F.flatten(F.collect_list("others")).alias("others"),
    )
    answered = F.array_min(F.filter("others", lambda ts: ts >= F.col("pending_ts")))
    late = F.col("pending_ts").isNotNull() & (F.col("answered_ts").isNull() | (F.col("answered_ts") > _deadline(max_wait_minutes)))
    return orders.withColumn("answered_ts", answered).drop("others").withColumn("late", late)


def current_alerts(spark: SparkSession, root: str, max_wait_minutes: int = 15) -> DataFrame:
    """``order_id, pin_code, pending_ts, answered_ts`` of the orders that are late by the stored state."""
    judged = spark.read.schema(_ALERTS).parquet(table_path(spark, "order_alerts", root))
    latest = judged.groupBy("order_id").agg(F.max_by(F.struct("pin_code", "pending_ts", "answered_ts", "late"), "batch_id").alias("now")).select("order_id", "now.*")
    clock = spark.read.schema(_TIMES).parquet(table_path(spark, "order_times", root)).agg(F.max("latest").alias("clock"))
    due = latest.where("late").join(F.broadcast(clock), _deadline(max_wait_minutes) <= F.col("clock"))
    return due.select("order_id", "pin_code", "pending_ts", "answered_ts")


def unanswered_orders(spark: SparkSession, events: DataFrame, root: str, max_wait_minutes: int = 15) -> DataFrame:
    """Keep alerts for orders without any answer in time while events stream in; return the current ones.

    An answer is any event at or after the order's placement that is not itself a placement.  It is
    in time up to and including the deadline.  After a stop, the next call goes on from the saved
    state.  A batch that is run again writes the same rows again.
    """
    times_path, alerts_path = table_path(spark, "order_times", root), table_path(spark, "order_alerts", root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_by_order(_order_times(batch), batch_id, times_path)
        parts = [int(part) for part in partition_values(spark, f"{times_path}/batch_id={batch_id}", "order_part")]
        times = spark.read.schema(_TIMES).parquet(times_path).where((F.col("batch_id") <= batch_id) & F.col("order_part").isin(parts))
        touched = times.where(F.col("batch_id") == batch_id).select(F.col("order_id").alias("_touched"))
        known = times.join(touched, F.col("order_id").eqNullSafe(F.col("_touched")), "left_semi")
        write_by_order(_judged(known, max_wait_minutes), batch_id, alerts_path)

    run_to_end(events.writeStream.foreachBatch(per_batch), table_path(spark, "_progress/order_alerts", root))
    return current_alerts(spark, root, max_wait_minutes)
