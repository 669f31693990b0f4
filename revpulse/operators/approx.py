"""Approximate distinct counts and quantiles for very large activity volumes.

HyperLogLog sketches and Greenwald-Khanna quantile summaries are merged across partitions,
so a hot rep or day never gathers its raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.dates import days_in_range, resolve_range, ts_in_days
from revpulse.operators.leads import touch_latency_values

# Relative standard deviation of the distinct-count sketch (1%, well inside a 5% bound).
DISTINCT_RSD = 0.01
# Log2 of the buckets in a sketch that starts as a list of values (0.8% error once it is full).
SKETCH_LOG_BUCKETS = 14
# Quantile summary accuracy: rank error at most 1/10000 of the values.
QUANTILE_ACCURACY = 10_000


def approx_engaged_leads_daily(activities: DataFrame, start, end) -> DataFrame:
    """Estimated distinct leads touched per day (any non-NULL lead_id, known or not)."""
    s, e = resolve_range(start, end)
    return (activities.where(ts_in_days("activity_ts", s, e) & F.col("lead_id").isNotNull())
            .groupBy(F.to_date("activity_ts").alias("metric_date"))
            .agg(F.approx_count_distinct("lead_id", DISTINCT_RSD).cast("double").alias("active_leads_estimate")))


def approx_active_leads_per_rep(activities: DataFrame, start, end) -> DataFrame:
    """Estimated distinct leads each acting rep touched per day. Most groups hold a handful of
    leads, so the sketch is one whose size follows its content."""
    s, e = resolve_range(start, end)
    return (activities.where(ts_in_days("activity_ts", s, e) & F.col("lead_id").isNotNull()
                             & F.col("rep_id").isNotNull())
            .groupBy(F.to_date("activity_ts").alias("metric_date"), "rep_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("lead_id", SKETCH_LOG_BUCKETS)).cast("double").alias("leads_estimate")))


def first_touch_latency_quantiles(leads: DataFrame, activities: DataFrame, start, end) -> DataFrame:
    """Approximate median and 90th percentile of days from creation to first touch for
    lead rows created each day, with the exact number of values."""
    v = touch_latency_values(leads, activities, start, end)
    q = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (v.groupBy("metric_date")
            .agg(F.count(F.lit(1)).alias("leads_touched"), q.alias("q"))
            .select("metric_date", F.col("leads_touched").cast("bigint"),
                    F.col("q")[0].cast("double").alias("p50_days"),
                    F.col("q")[1].cast("double").alias("p90_days")))


def deal_amount_quantiles_daily(opportunities: DataFrame, start, end) -> DataFrame:
    """Approximate median and 90th percentile of non-NULL amounts closing each day."""
    s, e = resolve_range(start, end)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (opportunities.where(days_in_range("close_date", s, e) & F.col("amount").isNotNull())
            .groupBy(F.col("close_date").alias("metric_date"))
            .agg(F.count(F.lit(1)).alias("deals"), q.alias("q"))
            .select("metric_date", F.col("deals").cast("bigint"),
                    F.col("q")[0].alias("p50_amount"), F.col("q")[1].alias("p90_amount")))
