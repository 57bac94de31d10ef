"""Partners' delivery times, compared as if all of them served the same areas.

An order's minutes are explained as an effect of its partner plus an effect of its PIN, by least
squares over all orders.  For given PIN effects each partner's effect is an average, so only the
PIN effects are unknown.  They are found by conjugate gradients: every step is one pass over the
counts of orders per partner and PIN, in which each task adds up its partners' share.  The Spark
driver holds a few numbers per PIN, never anything per order or partner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.graph import smallest_in_component
from orderpulse.operators.orders import order_facts
from orderpulse.sources.tables import storage_root

#: The search ends when what is left unexplained has shrunk by this factor.
TOLERANCE = 1e-12


def _weighted(rows: pa.RecordBatch, effects: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each cell its partner's row, PIN and orders; and of each partner the sum of effects over its orders."""
    served = rows["served"]
    partner = np.repeat(np.arange(len(rows)), np.diff(served.offsets.to_numpy()))
    area, orders = (served.flatten().field(name).to_numpy() for name in ("area", "orders"))
    return partner, area, orders, np.bincount(partner, orders * effects[area], minlength=len(rows))


def _unshared(effects: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per PIN, the sum over its orders of the PIN's effect less the average effect of the order's partner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(effects))
        for rows in batches:
            partner, area, orders, sums = _weighted(rows, effects)
            average = sums / rows["delivered_orders"].to_numpy()
            total += np.bincount(area, orders * (effects[area] - average[partner]), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["area", "value"])

    return run


def _area_effects(partners: DataFrame, gaps: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """PIN effects that explain ``gaps``, the minutes of each PIN's orders beyond their partners' averages."""
    scale = np.divide(1, weights, out=np.zeros(len(weights)), where=weights > 1e-9)
    effects, left = np.zeros(len(gaps)), np.where(scale > 0, gaps, 0)
    step = scale * left
    size = first = left @ step
    for _ in range(10 * len(gaps)):
        if size <= first * TOLERANCE**2:
            break
        summed = partners.mapInArrow(_unshared(step), "area long, value double").groupBy("area").agg(F.sum("value").alias("value")).toArrow()
        moved = np.zeros(len(gaps))
        moved[summed["area"].to_numpy()] = summed["value"].to_numpy()
        length = size / (step @ moved)
        effects += length * step
        left -= length * moved
        size, before = left @ (scale * left), size
        step = scale * left + size / before * step
    return effects


def partner_fair_comparison(events: DataFrame) -> DataFrame:
    """What each partner's deliveries would take on average in the areas that its whole group serves.

    Columns: ``partner_id, group_id, delivered_orders, avg_minutes, adjusted_minutes``.  Partners
    that served a common PIN, directly or through others, form a group, named by its smallest
    partner; adjusted minutes can be compared within a group only.  Delivered orders without a PIN
    or a final partner are left out.
    """
    spark = events.sparkSession
    storage_root(spark)  # gives a one-machine session its checkpoint folder
    delivered = order_facts(events).where("deliver_minutes is not null and pin_code is not null and partner_id != ''")
    cells = delivered.groupBy("partner_id", "pin_code").agg(F.count(F.lit(1)).alias("orders"), F.sum("deliver_minutes").alias("minutes")).checkpoint()

    own = Window.partitionBy("partner_id")
    share = F.col("orders") / F.sum("orders").over(own)
    compared = cells.select("pin_code", (F.col("minutes") - share * F.sum("minutes").over(own)).alias("gap"), (F.col("orders") * (1 - share)).alias("weight"))
    areas = compared.groupBy("pin_code").agg(F.sum("gap").alias("gap"), F.sum("weight").alias("weight")).toPandas()
    numbered = spark.createDataFrame(list(zip(areas["pin_code"], range(len(areas)))), "pin_code string, area int")
    partners = cells.join(numbered, "pin_code").groupBy("partner_id").agg(
        F.sum("orders").alias("delivered_orders"), F.sum("minutes").alias("minutes"), F.collect_list(F.struct("area", "orders")).alias("served")
    ).checkpoint()
    effects = _area_effects(partners, areas["gap"].to_numpy(float), areas["weight"].to_numpy(float))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sums = _weighted(rows, effects)[3]
            yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(sums)], [*rows.schema.names[:3], "by_area"])

    explained = partners.mapInArrow(explain, "partner_id string, delivered_orders long, minutes long, by_area double")
    grouped = explained.join(smallest_in_component(cells.select("partner_id", "pin_code"), "partner_id", "pin_code"), "partner_id")
    usual = grouped.groupBy("label").agg((F.sum("by_area") / F.sum("delivered_orders")).alias("usual"))
    return grouped.join(usual, "label").select(
        "partner_id",
        F.col("label").alias("group_id"),
        "delivered_orders",
        (F.col("minutes") / F.col("delivered_orders")).alias("avg_minutes"),
        ((F.col("minutes") - F.col("by_area")) / F.col("delivered_orders") + F.col("usual")).alias("adjusted_minutes"),
    )
