"""Date ranges, day spines and pushdown-friendly day filters.

A timestamp's day is its stored (wall-clock) date. Filters on a day range are written as
literal timestamp bounds so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def resolve_range(start: DateLike, end: DateLike) -> tuple[dt.date, dt.date]:
    """Validate an inclusive day range; a start after the end is an error."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"date range start {s} is after end {e}")
    return s, e


def _ntz(value: dt.date) -> Column:
    return F.lit(value.isoformat() + " 00:00:00").cast("timestamp_ntz")


def ts_in_days(col: Column | str, start: dt.date, end: dt.date) -> Column:
    """True when a timestamp falls on a day in [start, end]; pushes down as bounds."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= _ntz(start)) & (c < _ntz(end + dt.timedelta(days=1)))


def ts_before_day_end(col: Column | str, day: dt.date) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c < _ntz(day + dt.timedelta(days=1))


def days_in_range(col: Column | str, start: dt.date, end: dt.date) -> Column:
    """True when a date column lies in [start, end]."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(start), F.lit(end))


def day_sequence(start: dt.date, end: dt.date) -> Column:
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


def with_days(df: DataFrame, start: dt.date, end: dt.date, name: str = "metric_date") -> DataFrame:
    """Repeat every row of ``df`` once per day of the range (a generator, not a join)."""
    return df.withColumn(name, F.explode(day_sequence(start, end)))


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "metric_date") -> DataFrame:
    """One row per day of the inclusive range; its size is the range length."""
    return spark.range(1).select(F.explode(day_sequence(start, end)).alias(name))
