"""Company-wide daily funnel tables.

Each table is built from per-day partial aggregates of every source (grouped
by day), combined with a day spine so empty days still get a row. A range result therefore
equals the union of one-day results, and the number of scans does not grow with the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revpulse.functions.arith import exact_mean_days, exact_ratio, micros_between, micros_since_epoch
from revpulse.functions.dates import day_spine, days_in_range, resolve_range, ts_in_days, with_days
from revpulse.functions.text import code_equals, is_lost, is_won, label_or_unknown
from revpulse.operators.leads import first_touch_times

def _zero_money():
    return F.lit(0).cast("decimal(38,2)")


def leads_of(leads: DataFrame, rows: DataFrame) -> DataFrame:
    """Lead rows whose lead_id occurs in ``rows``. For a short range ``rows`` is small and
    adaptive execution broadcasts its ids, so only the relevant leads are shuffled."""
    ids = rows.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    return leads.join(ids, "lead_id", "left_semi")


def _lead_creation_stats(leads: DataFrame) -> DataFrame:
    """Per lead_id: rows with a creation time and their summed epoch microseconds.

    Joining opportunities to this instead of to raw lead rows gives the sum over
    (opportunity, lead row) pairs without materialising the pairs."""
    return (leads.where(F.col("lead_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("lead_id")
            .agg(F.count(F.lit(1)).alias("n_leads"),
                 F.sum(micros_since_epoch("created_at")).alias("created_micros")))


def funnel_day_parts(leads: DataFrame, activities: DataFrame, opportunities: DataFrame,
                     start, end, touches: DataFrame | None = None) -> DataFrame:
    """Unrounded per-day sums behind the executive funnel, one row per day of the range.

    ``touches`` may carry precomputed first-touch times (as ``first_touch_times`` returns)
    so a refresh scans the activity history once for several tables."""
    s, e = resolve_range(start, end)
    spark = leads.sparkSession
    created = leads.where(ts_in_days("created_at", s, e)).select("lead_id", "created_at")
    if touches is None:
        # A lead first touched in the range has an activity in it; with the leads created in
        # the range these are the only first touches needed. Each is still the minimum over
        # the lead's whole history, but only those leads' activities are shuffled.
        relevant = (activities.where(ts_in_days("activity_ts", s, e)).select("lead_id")
                    .unionByName(created.select("lead_id")))
        touches = first_touch_times(activities.join(
            relevant.where(F.col("lead_id").isNotNull()).distinct(), "lead_id", "left_semi"))

    lead_day = (created.join(touches, "lead_id", "left")
                .groupBy(F.to_date("created_at").alias("metric_date"))
                .agg(F.count(F.lit(1)).alias("leads_created"),
                     F.count("first_touch_at").alias("touched_leads"),
                     F.sum(micros_between("created_at", "first_touch_at")).alias("touch_micros")))

    first_in_range = touches.where(ts_in_days("first_touch_at", s, e))
    known_ids = leads_of(leads, first_in_range).select("lead_id").distinct()
    engaged_day = (first_in_range
                   .join(known_ids, "lead_id", "left_semi")
                   .groupBy(F.to_date("first_touch_at").alias("metric_date"))
                   .agg(F.count(F.lit(1)).alias("leads_engaged")))

    close_micros = F.unix_date("close_date").cast("decimal(38,0)") * F.lit(86_400_000_000)
    opps = opportunities.where(days_in_range("close_date", s, e))
    opp_day = (opps.join(_lead_creation_stats(leads_of(leads, opps)), "lead_id", "left")
               .groupBy(F.col("close_date").alias("metric_date"))
               .agg(F.count(F.lit(1)).alias("opps_created"),
                    F.count_if(is_won()).alias("opps_won"),
                    F.count_if(is_lost()).alias("opps_lost"),
                    F.coalesce(F.sum("amount"), _zero_money()).alias("pipeline_created"),
                    F.coalesce(F.sum(F.when(is_won(), F.col("amount"))), _zero_money()).alias("revenue_won"),
                    F.sum("n_leads").alias("opp_pairs"),
                    F.sum(F.col("n_leads") * close_micros - F.col("created_micros")).alias("opp_micros")))

    # Each per-day aggregate holds at most one row per day of the range, so broadcasting
    # it to the day spine is bounded by the range length, whatever the data volume.
    spine = day_spine(spark, s, e)
    parts = (spine.join(F.broadcast(lead_day), "metric_date", "left")
             .join(F.broadcast(engaged_day), "metric_date", "left")
             .join(F.broadcast(opp_day), "metric_date", "left"))
    zero = F.lit(0).cast("bigint")
    return parts.select(
        "metric_date",
        F.coalesce("leads_created", zero).alias("leads_created"),
        F.coalesce("leads_engaged", zero).alias("leads_engaged"),
        F.coalesce("opps_created", zero).alias("opps_created"),
        F.coalesce("opps_won", zero).alias("opps_won"),
        F.coalesce("opps_lost", zero).alias("opps_lost"),
        F.coalesce("pipeline_created", _zero_money()).alias("pipeline_created"),
        F.coalesce("revenue_won", _zero_money()).alias("revenue_won"),
        F.coalesce("touched_leads", zero).alias("touched_leads"),
        F.col("touch_micros"),
        F.coalesce("opp_pairs", zero).alias("opp_pairs"),
        F.col("opp_micros"))


def exec_funnel_daily(leads: DataFrame, activities: DataFrame, opportunities: DataFrame,
                      start, end, touches: DataFrame | None = None) -> DataFrame:
    """One row per day: leads created and engaged, opportunities (dated by close date),
    wins, losses, pipeline, revenue, lead-to-opportunity ratio and two velocities.

    First touch looks at all history, so a past day's engagement can change when earlier
    activity is loaded. The conversion value is a ratio of two same-day counts, not a
    percentage, and can exceed 1. Velocities are exact means in fractional days and may be
    negative.
    """
    p = funnel_day_parts(leads, activities, opportunities, start, end, touches)
    return p.select(
        "metric_date",
        F.col("leads_created").cast("int").alias("leads_created"),
        F.col("leads_engaged").cast("int").alias("leads_engaged"),
        F.col("opps_created").cast("int").alias("opps_created"),
        F.col("opps_won").cast("int").alias("opps_won"),
        F.col("opps_lost").cast("int").alias("opps_lost"),
        F.col("pipeline_created").cast("decimal(14,2)").alias("pipeline_created"),
        F.col("revenue_won").cast("decimal(14,2)").alias("revenue_won"),
        exact_ratio("opps_created", "leads_created", 9, 4).alias("lead_to_opp_conv_pct"),
        exact_mean_days("touch_micros", "touched_leads", 12, 4).alias("avg_days_to_first_touch"),
        exact_mean_days("opp_micros", "opp_pairs", 12, 4).alias("avg_days_lead_to_opp"))


def exec_funnel_range_totals(leads: DataFrame, activities: DataFrame, opportunities: DataFrame,
                             start, end) -> DataFrame:
    """The executive funnel over a whole range in one row, with pooled ratio and means."""
    s, e = resolve_range(start, end)
    p = funnel_day_parts(leads, activities, opportunities, s, e)
    t = p.agg(*[F.sum(c).alias(c) for c in (
        "leads_created", "leads_engaged", "opps_created", "opps_won", "opps_lost",
        "pipeline_created", "revenue_won", "touched_leads", "touch_micros", "opp_pairs", "opp_micros")])
    return t.select(
        F.lit(s).alias("start_date"), F.lit(e).alias("end_date"),
        *[F.col(c).cast("bigint").alias(c) for c in (
            "leads_created", "leads_engaged", "opps_created", "opps_won", "opps_lost")],
        F.col("pipeline_created").cast("decimal(18,2)").alias("pipeline_created"),
        F.col("revenue_won").cast("decimal(18,2)").alias("revenue_won"),
        exact_ratio("opps_created", "leads_created", 9, 4).alias("lead_to_opp_conv_pct"),
        exact_mean_days("touch_micros", "touched_leads", 12, 4).alias("avg_days_to_first_touch"),
        exact_mean_days("opp_micros", "opp_pairs", 12, 4).alias("avg_days_lead_to_opp"))


def daily_lead_metrics(leads: DataFrame, activities: DataFrame, opportunities: DataFrame,
                       start, end) -> DataFrame:
    """One zero-filled row per day: new, qualified and disqualified leads, meetings,
    opportunities closing, deals won and lost, and revenue won."""
    s, e = resolve_range(start, end)
    spark = leads.sparkSession
    lead_day = (leads.where(ts_in_days("created_at", s, e))
                .groupBy(F.to_date("created_at").alias("metric_date"))
                .agg(F.count(F.lit(1)).alias("new_leads"),
                     F.count_if(code_equals("status", "qualified")).alias("qualified_leads"),
                     F.count_if(code_equals("status", "disqualified")).alias("disqualified_leads")))
    meet_day = (activities.where(ts_in_days("activity_ts", s, e) & code_equals("activity_type", "meeting"))
                .groupBy(F.to_date("activity_ts").alias("metric_date"))
                .agg(F.count(F.lit(1)).alias("meetings_scheduled")))
    opp_day = (opportunities.where(days_in_range("close_date", s, e))
               .groupBy(F.col("close_date").alias("metric_date"))
               .agg(F.count(F.lit(1)).alias("opportunities_created"),
                    F.count_if(is_won()).alias("deals_won"),
                    F.count_if(is_lost()).alias("deals_lost"),
                    F.coalesce(F.sum(F.when(is_won(), F.col("amount"))), _zero_money()).alias("revenue_won")))
    spine = day_spine(spark, s, e)  # per-day aggregates below: at most one row per day
    j = (spine.join(F.broadcast(lead_day), "metric_date", "left")
         .join(F.broadcast(meet_day), "metric_date", "left")
         .join(F.broadcast(opp_day), "metric_date", "left"))
    ints = ["new_leads", "qualified_leads", "disqualified_leads", "meetings_scheduled",
            "opportunities_created", "deals_won", "deals_lost"]
    return j.select("metric_date", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ints],
                    F.coalesce("revenue_won", _zero_money()).cast("decimal(12,2)").alias("revenue_won"))


def daily_lead_funnel(leads: DataFrame, opportunities: DataFrame, start, end) -> DataFrame:
    """Per day and lead-source label: leads to date, new leads, qualified new leads and
    opportunities closing (under their lead's label, 'Unknown' without a lead).

    Labels come from all lead rows plus 'Unknown'. Totals to date are a running sum per
    label over per-day counts (the window holds one row per distinct day per label)."""
    s, e = resolve_range(start, end)
    spark = leads.sparkSession
    lab = label_or_unknown("lead_source")
    labels = (leads.select(lab.alias("lead_source"))
              .unionByName(spark.createDataFrame([("Unknown",)], "lead_source string"))
              .distinct())
    lead_days = (leads.where(F.col("created_at").isNotNull() & (F.to_date("created_at") <= F.lit(e)))
                 .groupBy(lab.alias("lead_source"), F.to_date("created_at").alias("metric_date"))
                 .agg(F.count(F.lit(1)).alias("new_leads"),
                      F.count_if(code_equals("status", "qualified")).alias("qualified_leads"))
                 .withColumn("opps_created", F.lit(0).cast("bigint")))
    # One label per lead (copies agree; the smallest if they do not). collect_set keeps at
    # most one entry per distinct label, so this runs as a hash aggregation.
    opps = opportunities.where(days_in_range("close_date", s, e))
    lead_label = (leads_of(leads, opps)
                  .groupBy("lead_id").agg(F.array_min(F.collect_set(lab)).alias("lead_label")))
    opp_days = (opps
                .join(lead_label, "lead_id", "left")
                .groupBy(F.coalesce("lead_label", F.lit("Unknown")).alias("lead_source"),
                         F.col("close_date").alias("metric_date"))
                .agg(F.count(F.lit(1)).alias("opps_created"))
                .withColumn("new_leads", F.lit(0).cast("bigint"))
                .withColumn("qualified_leads", F.lit(0).cast("bigint")))
    grid = (with_days(labels, s, e)
            .withColumn("new_leads", F.lit(0).cast("bigint"))
            .withColumn("qualified_leads", F.lit(0).cast("bigint"))
            .withColumn("opps_created", F.lit(0).cast("bigint")))
    cols = ["lead_source", "metric_date", "new_leads", "qualified_leads", "opps_created"]
    w = Window.partitionBy("lead_source").orderBy("metric_date").rowsBetween(Window.unboundedPreceding, 0)
    daily = (lead_days.select(cols).unionByName(opp_days.select(cols)).unionByName(grid.select(cols))
             .groupBy("lead_source", "metric_date")
             .agg(F.sum("new_leads").alias("new_leads"), F.sum("qualified_leads").alias("qualified_leads"),
                  F.sum("opps_created").alias("opps_created"))
             .withColumn("total_leads", F.sum("new_leads").over(w))
             .where(F.col("metric_date") >= F.lit(s)))
    return daily.select("metric_date", "lead_source",
                        F.col("total_leads").cast("int").alias("total_leads"),
                        F.col("new_leads").cast("int").alias("new_leads"),
                        F.col("qualified_leads").cast("int").alias("qualified_leads"),
                        F.col("opps_created").cast("int").alias("opps_created"))


def _latency_select(agg: DataFrame, key: str) -> DataFrame:
    return agg.select("metric_date", key,
                      F.col("leads_created").cast("int").alias("leads_created"),
                      F.col("leads_touched").cast("int").alias("leads_touched"),
                      exact_mean_days("touch_micros", "leads_touched", 12, 4).alias("avg_days_to_first_touch"))


def first_touch_latency_by_source(leads: DataFrame, activities: DataFrame, start, end) -> DataFrame:
    """Speed to first touch for leads created each day, per lead-source label."""
    from revpulse.operators.leads import first_touch_latency
    agg = first_touch_latency(leads, activities, start, end, label_or_unknown("lead_source").alias("lead_source"))
    return _latency_select(agg, "lead_source")


def first_touch_latency_by_rep(leads: DataFrame, activities: DataFrame, reps: DataFrame,
                               start, end) -> DataFrame:
    """Speed to first touch for leads created each day, per owning rep (-1 when the
    owner is NULL or not in reps)."""
    from revpulse.operators.leads import first_touch_latency
    known = reps.select(F.col("rep_id").alias("known_rep")).distinct()
    owned = (leads.join(known, leads["rep_id"] == known["known_rep"], "left")
             .withColumn("owner", F.coalesce(F.col("known_rep"), F.lit(-1).cast("bigint")))
             .drop("known_rep"))
    agg = first_touch_latency(owned, activities, start, end, F.col("owner").alias("rep_id"))
    return _latency_select(agg, "rep_id")
