"""Column expressions used across the library.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fourteen status literals of the delivery report, in report column order.
# Matching is exact: case and white space matter ('delivered' is unknown).
STATUSES = [
    "PendingAssignment",
    "Accepted",
    "HeadingforPickup",
    "ArrivedatPickup",
    "PickedUp",
    "OutforDelivery",
    "ArrivedatDoorStep",
    "Delivered",
    "Dropped",
    "DelayedatPickup",
    "DeliveryFailed",
    "ReturningtoStore",
    "Returned",
    "Cancelled",
]

# Report column for each status, in the same order as STATUSES.
STATUS_COLUMNS = [
    "total_pending_assignment",
    "total_accepted",
    "total_heading_for_pickup",
    "total_arrived_at_pickup",
    "total_picked_up",
    "total_out_for_delivery",
    "total_arrived_at_doorstep",
    "total_delivered",
    "total_dropped",
    "total_delayed_at_pickup",
    "total_delivery_failed",
    "total_returning_to_store",
    "total_returned",
    "total_cancelled",
]

PENDING = "PendingAssignment"
ACCEPTED = "Accepted"
PICKED_UP = "PickedUp"
ARRIVED = "ArrivedatDoorStep"
DELIVERED = "Delivered"
DROPPED = "Dropped"
CANCELLED = "Cancelled"
FAILED = "DeliveryFailed"
RETURNED = "Returned"

# A far-future instant; (FAR_FUTURE - event_ts) shrinks as event_ts grows, so
# the minimum of struct(age, value) is the latest event, ties to the smallest value.
_FAR_FUTURE = "2200-01-01 00:00:00"


def is_status(status: str, column: str = "status") -> Column:
    """Exact status match (no trimming, no case folding)."""
    return F.col(column) == F.lit(status)


def has_partner(column: str = "partner_id") -> Column:
    """True when the partner is neither null nor the empty string."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(""))


def latest_partner_key(ts: str = "event_ts", partner: str = "partner_id") -> Column:
    """Aggregate input whose ``min`` selects the latest partnered event.

    Null for events without a partner, so ``min`` skips them.  Among events
    at the same latest time, the smallest partner string wins.
    """
    age = F.lit(_FAR_FUTURE).cast("timestamp_ntz") - F.col(ts)
    return F.when(has_partner(partner), F.struct(age.alias("age"), F.col(partner).alias("value")))


def latest_value_key(value: Column, ts: str = "event_ts") -> Column:
    """Like :func:`latest_partner_key` for any value: latest event, ties to smallest."""
    age = F.lit(_FAR_FUTURE).cast("timestamp_ntz") - F.col(ts)
    return F.struct(age.alias("age"), value.alias("value"))


def partner_from_key(key: Column) -> Column:
    """Extract the value chosen by ``min(latest_partner_key(...))``."""
    return key.getField("value")


def whole_minutes(start: str, end: str) -> Column:
    """Whole elapsed minutes from column ``start`` to column ``end``.

    Truncated toward zero (90 seconds early is -1), null when either end is
    null.  Interval division is exact and, unlike a calendar difference, does
    not depend on the session time zone: a wall-clock hour across a
    daylight-saving change still counts as 60 minutes.
    """
    return F.expr(f"(`{end}` - `{start}`) div interval '1' minute")


def whole_seconds(start: str, end: str) -> Column:
    """Whole elapsed seconds from column ``start`` to column ``end``."""
    return F.expr(f"(`{end}` - `{start}`) div interval '1' second")


def round_half_away(numerator: Column, denominator: Column, scale_factor: int = 1) -> Column:
    """``numerator / denominator * scale_factor`` rounded half away from zero to 2 places.

    Uses exact integer arithmetic on long sums and counts, so a value like
    41/40 = 1.025 rounds to 1.03 however many rows were averaged.  Returns a
    decimal with two places; null when the denominator is zero or null.
    """
    num = numerator.cast("decimal(38,0)") * F.lit(scale_factor)
    den = denominator.cast("decimal(38,0)")
    # floor((200 * |num| + den) / (2 * den)) in exact decimal arithmetic
    top = F.lit(200) * F.abs(num) + den
    bottom = F.lit(2) * den
    magnitude = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed / F.lit(100))


def _rounded_by_count(total: Column, count: Column, scale_factor: int = 1) -> Column:
    """Like :func:`round_half_away` for a long ``total`` and a number of rows, in long arithmetic.

    Reports have a row for nearly every few orders, and wide decimals would take most of their time.
    The whole part and the rest are scaled apart, so no step outgrows a long.
    """
    rows = F.when(count > 0, count.cast("long"))
    whole, rest = F.call_function("div", F.abs(total), rows), F.abs(total) % rows
    hundredths = whole * (100 * scale_factor) + F.call_function("div", rest * (200 * scale_factor) + rows, rows * 2)
    return F.when(total < 0, -hundredths).otherwise(hundredths).cast("decimal(19,0)") * F.lit(Decimal("0.01"))


def rounded_average(total: Column, count: Column, precision: int = 10) -> Column:
    """Average ``total / count`` of whole numbers as ``decimal(precision, 2)``."""
    return _rounded_by_count(total, count).cast(f"decimal({precision},2)")


def rounded_percentage(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as ``decimal(5,2)``, rounded half away from zero."""
    return _rounded_by_count(part, whole, 100).cast("decimal(5,2)")


def minutes_as_decimal(minutes: Column) -> Column:
    """Whole minutes stored with two zero decimals, as in the stored reports."""
    return minutes.cast("decimal(10,2)")
