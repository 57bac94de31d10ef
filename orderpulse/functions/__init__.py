"""Column expressions and constants shared by all operators."""

from orderpulse.functions.expressions import (
    STATUS_COLUMNS,
    STATUSES,
    has_partner,
    is_status,
    latest_partner_key,
    latest_value_key,
    minutes_as_decimal,
    partner_from_key,
    round_half_away,
    rounded_average,
    rounded_percentage,
    whole_minutes,
    whole_seconds,
)

__all__ = [
    "STATUS_COLUMNS",
    "STATUSES",
    "has_partner",
    "is_status",
    "latest_partner_key",
    "latest_value_key",
    "minutes_as_decimal",
    "partner_from_key",
    "round_half_away",
    "rounded_average",
    "rounded_percentage",
    "whole_minutes",
    "whole_seconds",
]
