"""Exact decimal ratios and means of durations.

Spark's decimal division keeps only six fractional digits for wide operands, so dividing
and then rounding can round twice. These helpers divide integers exactly instead:
for n and d > 0, round_half_away(n / d, s) = sign(n) * floor((2 * 10^s * |n| + d) / (2 * d)) / 10^s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
_EPOCH = "1970-01-01 00:00:00"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_ratio(numerator: Column | str, denominator: Column | str,
                precision: int = 12, scale: int = 4) -> Column:
    """n / d rounded half away from zero to ``scale`` places as decimal(precision, scale).

    Both operands must be integral (integer, bigint or decimal with scale 0). NULL when the
    denominator is NULL or not positive.
    """
    n = _c(numerator).cast("decimal(38,0)")
    d = _c(denominator).cast("decimal(38,0)")
    twice_scaled = F.lit(2 * 10 ** scale).cast("decimal(38,0)") * F.abs(n) + d
    quotient = _int_div(twice_scaled, d * F.lit(2).cast("decimal(38,0)"))
    signed = F.when(n < 0, -quotient).otherwise(quotient)
    unit = F.lit(1).cast("decimal(1,0)") if scale == 0 else F.lit("0." + "0" * (scale - 1) + "1").cast(f"decimal({scale},{scale})")
    return F.when(d > 0, (signed * unit).cast(f"decimal({precision},{scale})"))


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of a non-negative integral decimal by a positive one, exactly."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds as decimal(38,0), for timestamp_ntz or date operands."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("decimal(38,0)")


def micros_since_epoch(col: Column | str) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00 as decimal(38,0)."""
    return micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), _c(col))


def exact_mean_days(sum_micros: Column | str, count: Column | str,
                    precision: int = 12, scale: int = 4) -> Column:
    """Mean of durations in fractional days from a summed microsecond total and a count."""
    return exact_ratio(sum_micros, _c(count).cast("decimal(38,0)") * F.lit(MICROS_PER_DAY),
                       precision, scale)
