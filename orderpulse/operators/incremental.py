"""Keeping additive aggregates current by differences.

A stored table of per-key sums moves to a new state by adding the sums of
recomputed rows and subtracting the sums of the same rows as they were.
Only keys that appear in the difference are re-aggregated; every other row
is copied.  Keys may be null and are matched null-safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_by_difference(
    base: DataFrame,
    added: DataFrame,
    removed: DataFrame,
    keys: list[str],
    columns: list[str],
    count_column: str,
) -> DataFrame:
    """``base + added - removed`` per key; keys whose ``count_column`` drops to 0 go away.

    ``base`` holds one row per key.  The touched keys are the keys of
    ``added`` and ``removed``, which are sized by the change, not by the
    table: the optimizer may broadcast them (adaptive execution checks their
    size at run time) so ``base`` is matched without a shuffle, and only the
    touched rows are aggregated.
    """
    negated = removed.select(*keys, *[(-F.col(c)).alias(c) for c in columns])
    delta = added.select(*keys, *columns).unionByName(negated)
    touched = delta.select(*keys).distinct().withColumn("_touched", F.lit(True))
    matched = base.alias("b").join(
        touched.alias("t"), [F.col(f"b.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys], "left"
    ).select(*[F.col(f"b.{k}").alias(k) for k in keys], *[F.col(f"b.{c}").alias(c) for c in columns], "t._touched")
    kept = matched.filter(F.col("_touched").isNull()).drop("_touched")
    changed = (
        matched.filter(F.col("_touched")).drop("_touched")
        .unionByName(delta)
        .groupBy(*keys)
        .agg(*[F.sum(c).alias(c) for c in columns])
        .filter(F.col(count_column) > 0)
    )
    return kept.unionByName(changed)
