"""Consecutive rows within a key, without sorting a whole key in one task.

A plain ``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task.  Here each key's rows are split into time buckets (a day of
``event_ts`` by default): neighbours inside a bucket come from a window over
(key, bucket), and the pair that crosses from one bucket to the next comes
from one summary row per (key, bucket) — its first and last row — ordered by
bucket.  A key holding a large share of all rows is thereby spread over as
many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(
    rows: DataFrame,
    key: str,
    order_by: list[str],
    value: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Pairs (``key``, ``from_value``, ``to_value``) of each row and the next one.

    Rows of a key are ordered by ``order_by`` (ties keep their full order
    through the remaining columns of ``order_by``; identical rows are
    interchangeable).  ``bucket`` must not decrease along that order; it
    defaults to the date of the first ordering column.
    """
    bucket = bucket if bucket is not None else F.to_date(F.col(order_by[0]))
    keyed = rows.select(key, *dict.fromkeys(order_by + [value]), bucket.alias("_bucket"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order_by)
    within = keyed.select(
        key, F.col(value).alias("from_value"), F.lead(value).over(inside).alias("to_value")
    ).filter(F.col("to_value").isNotNull())

    position = F.struct(*[F.col(c) for c in dict.fromkeys(order_by + [value])])
    ends = keyed.groupBy(key, "_bucket").agg(
        F.min(position)[value].alias("_first"), F.max(position)[value].alias("_last")
    )
    across_window = Window.partitionBy(key).orderBy("_bucket")
    across = ends.select(
        key, F.lag("_last").over(across_window).alias("from_value"), F.col("_first").alias("to_value")
    ).filter(F.col("from_value").isNotNull())
    return within.unionByName(across)


def running_total(rows: DataFrame, key: str, at: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the key's rows at or before each row's time ``at``.

    Rows at the same time count together.  Totals are kept per day and carried from one day to the
    next, so a key with a large share of the rows is spread over as many tasks as it has days.
    """
    dated = rows.withColumn("_day", F.to_date(at))
    per_day = dated.groupBy(key, "_day").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select(key, "_day", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    within = F.sum(value).over(Window.partitionBy(key, "_day").orderBy(at))
    counted = dated.withColumn("_within", within).join(carried, [key, "_day"])
    return counted.withColumn(name, F.col("_carried") + F.col("_within")).drop("_day", "_within", "_carried")
