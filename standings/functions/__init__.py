"""Scalar column functions: lenient number parsing, wall-clock dates, months, growth."""

from standings.functions.columns import (
    MISSING_VALUE_TOKENS,
    fraction_to_id,
    growth,
    instant_to_wall_clock,
    month_label,
    month_of_label,
    month_start,
    months_between_starts,
    nan_to_null,
    nanoseconds_to_wall_clock,
    null_if_token,
    parse_month_label,
    points_problem,
    to_id,
    to_local_timestamp,
    to_number,
)

__all__ = [
    "MISSING_VALUE_TOKENS",
    "fraction_to_id",
    "growth",
    "instant_to_wall_clock",
    "month_label",
    "month_of_label",
    "month_start",
    "months_between_starts",
    "nan_to_null",
    "nanoseconds_to_wall_clock",
    "null_if_token",
    "parse_month_label",
    "points_problem",
    "to_id",
    "to_local_timestamp",
    "to_number",
]
