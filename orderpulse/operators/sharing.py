"""Publishing the event log without exposing customers."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.expressions import has_partner, whole_seconds
from orderpulse.operators.orders import order_first_pending
from orderpulse.sources.tables import write_staged


def pseudonym(column: str, secret: str) -> Column:
    """A keyed hash of an id: equal ids give equal text, which nobody can link to an id without the secret."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:{column}:"), F.col(column)), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def shared_areas(events: DataFrame, k: int) -> DataFrame:
    """``pin_code, pin_area``: each PIN cut to a start that at least ``k`` requestors share.

    From the longest areas down, those with fewer requestors lose their last character and are then
    judged together with the areas of that length.  PINs that end with no area at all are left out
    unless enough requestors have them.  A null PIN counts as ''.
    """
    users = write_staged(events.select(F.coalesce("pin_code", F.lit("")).alias("pin_code"), "requestor_id").distinct().withColumn("pin_area", F.col("pin_code")), "area-users")
    longest = users.agg(F.max(F.length("pin_area"))).first()[0] or 0

    def small_areas(length: int) -> DataFrame:
        """Areas of a length with too few requestors; distinct pairs are counted, so no large group is gathered."""
        pairs = users.where(F.length("pin_area") == length).select("pin_area", "requestor_id").distinct()
        return pairs.groupBy("pin_area").count().where(F.col("count") < k).select("pin_area", F.lit(True).alias("_small"))

    for length in range(longest, 0, -1):
        shorter = F.when(F.col("_small"), F.substring("pin_area", 1, length - 1)).otherwise(F.col("pin_area"))
        users = write_staged(users.join(small_areas(length), "pin_area", "left").select("pin_code", "requestor_id", shorter.alias("pin_area")), "area-users")
    return users.join(small_areas(0), "pin_area", "left_anti").select("pin_code", "pin_area").distinct()


def shareable_events(events: DataFrame, k: int = 5, secret: str | None = None) -> DataFrame:
    """The log with pseudonyms for ids, times relative to the order, and areas of at least ``k`` requestors.

    Columns: ``requestor_ref, order_ref, partner_ref, pin_area, status, order_year, order_month,
    seconds``.  Keep the ``secret`` to give the same ids the same pseudonyms next time; without one,
    a new one is drawn and forgotten.  Repeated rows stay.
    """
    secret = secret or secrets.token_hex(32)
    areas = shared_areas(events, k)
    rows = events.withColumn("pin_code", F.coalesce("pin_code", F.lit(""))).join(areas, "pin_code").join(order_first_pending(events), "order_id", "left")
    return rows.select(
        pseudonym("requestor_id", secret).alias("requestor_ref"),
        pseudonym("order_id", secret).alias("order_ref"),
        F.when(has_partner(), pseudonym("partner_id", secret)).otherwise(F.lit("")).alias("partner_ref"),
        "pin_area",
        "status",
        F.year("pending_ts").alias("order_year"),
        F.month("pending_ts").alias("order_month"),
        whole_seconds("pending_ts", "event_ts").alias("seconds"),
    )
