"""Column expressions shared by the metric operators."""

from revpulse.functions.arith import exact_mean_days, exact_ratio, micros_between, micros_since_epoch
from revpulse.functions.dates import day_spine, days_in_range, resolve_range, ts_in_days, with_days
from revpulse.functions.text import code_equals, is_lost, is_won, label_or_unknown, normalized

__all__ = [
    "exact_mean_days", "exact_ratio", "micros_between", "micros_since_epoch",
    "day_spine", "days_in_range", "resolve_range", "ts_in_days", "with_days",
    "code_equals", "is_lost", "is_won", "label_or_unknown", "normalized",
]
