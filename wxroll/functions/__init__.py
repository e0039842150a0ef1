"""Column expressions: wall-clock parsing, calendar parts, rounding."""

from wxroll.functions.timeparts import (
    TIMESTAMP_PATTERN,
    days_in_month,
    month_start,
    parse_wall_clock,
    previous_month_bounds,
    round_half_even,
    year_month,
    year_month_days,
)

__all__ = [
    "TIMESTAMP_PATTERN",
    "days_in_month",
    "month_start",
    "parse_wall_clock",
    "previous_month_bounds",
    "round_half_even",
    "year_month",
    "year_month_days",
]
