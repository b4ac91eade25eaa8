"""Column expressions shared by the operators."""

from shopfloor.functions.measures import (
    clean,
    hours_between,
    micros_between,
    on_time,
    pct_hundredths,
    round_ratio_half_even,
    segment_label,
    segment_order,
)

__all__ = [
    "clean",
    "hours_between",
    "micros_between",
    "on_time",
    "pct_hundredths",
    "round_ratio_half_even",
    "segment_label",
    "segment_order",
]
