"""Dimension tables that name, group and filter the rows of the daily metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.functions.dates import day_spine, resolve_range

# The rep that metric tables credit with the work of missing and unknown reps.
UNASSIGNED = (-1, "Unassigned")


def date_dimension(spark: SparkSession, start, end) -> DataFrame:
    """One row per day of the range with its year, quarter, month, week (by its Monday) and weekday (Monday is 1)."""
    s, e = resolve_range(start, end)
    day = F.col("metric_date")
    return day_spine(spark, s, e).select(
        day, F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.to_date(F.trunc(day, "week")).alias("week_start"), (F.weekday(day) + 1).alias("weekday"))


def rep_dimension(reps: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per rep, and one for unassigned work, with the first and last day of any activity.

    Activities are reduced to one row per acting rep before reps are looked up, so the system user
    that logs a large part of them weighs no more than any other.
    """
    unassigned, label = UNASSIGNED
    known = reps.where(F.col("rep_id") != unassigned).select("rep_id", "rep_name")
    spans = activities.groupBy("rep_id").agg(F.min("activity_ts").alias("first"), F.max("activity_ts").alias("last"))
    spans = (spans.join(known.select("rep_id", F.col("rep_id").alias("known")), "rep_id", "left")
             .groupBy(F.coalesce("known", F.lit(unassigned)).alias("rep_id"))
             .agg(F.to_date(F.min("first")).alias("first_active_on"), F.to_date(F.max("last")).alias("last_active_on")))
    rest = reps.sparkSession.range(1).select(F.lit(unassigned).cast("bigint").alias("rep_id"), F.lit(label).alias("rep_name"))
    return known.unionByName(rest).join(spans, "rep_id", "left")


def write_dimensions(reps: DataFrame, activities: DataFrame, out: str, start, end) -> DataFrame:
    """Replace the tables ``dates`` and ``reps`` under ``out``; return the reps read back."""
    base, spark = out.rstrip("/"), reps.sparkSession
    date_dimension(spark, start, end).write.mode("overwrite").parquet(f"{base}/dates")
    rep_dimension(reps, activities).write.mode("overwrite").parquet(f"{base}/reps")
    return spark.read.parquet(f"{base}/reps")
