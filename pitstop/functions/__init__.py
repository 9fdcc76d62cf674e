"""Column expressions shared by the feature, quality and scoring operators."""

from pitstop.functions.dates import (
    date_lit,
    day_diff,
    hours_between,
    in_last_days,
    micros,
    month_diff,
    snapshot_cut_date,
    ts_lit,
    window_start,
    year_diff,
)
from pitstop.functions.ratios import safe_ratio

__all__ = [
    "date_lit",
    "day_diff",
    "hours_between",
    "in_last_days",
    "micros",
    "month_diff",
    "safe_ratio",
    "snapshot_cut_date",
    "ts_lit",
    "window_start",
    "year_diff",
]
