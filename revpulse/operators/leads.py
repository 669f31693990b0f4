"""Lead-level metrics: first touch, derived stages, stage and status snapshots, interactions.

All operators pre-aggregate the large, possibly skewed inputs (activities, interactions,
repeated lead rows) by ``lead_id`` before joining, so a lead with very many activities
costs one partial-aggregate row per task, never a fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revpulse.functions.arith import exact_ratio, micros_between
from revpulse.functions.dates import resolve_range, ts_in_days, with_days
from revpulse.functions.text import is_won, label_or_unknown

UNENGAGED = "Unengaged"
ENGAGED = "Engaged"
CONVERTED = "Converted to Opportunity"
# Derived lead stages, in funnel order.
LEAD_STAGES = (UNENGAGED, ENGAGED, CONVERTED)


def first_touch_times(activities: DataFrame) -> DataFrame:
    """Earliest non-NULL activity time per non-NULL lead_id, over all history.

    Partial aggregation runs before the shuffle, so a lead with millions of activities
    sends one row per map task.
    """
    return (activities
            .where(F.col("lead_id").isNotNull() & F.col("activity_ts").isNotNull())
            .groupBy("lead_id")
            .agg(F.min("activity_ts").alias("first_touch_at")))


def _first_touch_of(rows: DataFrame, activities: DataFrame) -> DataFrame:
    """First touch (over all history) of the leads in ``rows`` only: their activities are
    selected by a semi-join before the aggregation, which adaptive execution broadcasts
    when the lead set is small, as for a daily run."""
    ids = rows.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    return first_touch_times(activities.join(ids, "lead_id", "left_semi"))


def _touched_ids(activities: DataFrame) -> DataFrame:
    return (activities
            .where(F.col("lead_id").isNotNull() & F.col("activity_ts").isNotNull())
            .select("lead_id").distinct()
            .withColumn("touched", F.lit(True)))


def _opportunity_ids(opportunities: DataFrame) -> DataFrame:
    return (opportunities.where(F.col("lead_id").isNotNull())
            .select("lead_id").distinct()
            .withColumn("has_opp", F.lit(True)))


def first_touch(leads: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per distinct lead_id with its earliest activity time (NULL if untouched)."""
    ids = leads.select("lead_id").distinct()
    return ids.join(first_touch_times(activities), "lead_id", "left")


def _stage_expr() -> F.Column:
    return (F.when(F.col("touched").isNull(), F.lit(UNENGAGED))
            .when(F.col("has_opp").isNull(), F.lit(ENGAGED))
            .otherwise(F.lit(CONVERTED)))


def lead_stages(leads: DataFrame, activities: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Classify each distinct lead_id: no timed activity is Unengaged (even with an
    opportunity); otherwise no opportunity is Engaged; otherwise Converted to Opportunity."""
    ids = leads.select("lead_id").distinct()
    return (ids.join(_touched_ids(activities), "lead_id", "left")
            .join(_opportunity_ids(opportunities), "lead_id", "left")
            .select("lead_id", _stage_expr().alias("lead_stage")))


def current_stage_counts(leads: DataFrame, activities: DataFrame, opportunities: DataFrame,
                         touches: DataFrame | None = None) -> DataFrame:
    """Lead rows per derived stage as the sources stand now (repeated rows counted).

    ``touches`` may carry precomputed first-touch times: their lead ids are exactly the
    touched leads."""
    rows = leads.groupBy("lead_id").agg(F.count(F.lit(1)).alias("n"))
    touched = (touches.select("lead_id", F.lit(True).alias("touched")) if touches is not None
               else _touched_ids(activities))
    return (rows.join(touched, "lead_id", "left")
            .join(_opportunity_ids(opportunities), "lead_id", "left")
            .groupBy(_stage_expr().alias("lead_stage"))
            .agg(F.sum("n").alias("n")))


def lead_stage_snapshot_daily(leads: DataFrame, activities: DataFrame, opportunities: DataFrame,
                              start, end, touches: DataFrame | None = None) -> DataFrame:
    """Current stage counts stamped on every day of the range (not as of the day).

    A stage with no leads has no row. The day stamp is a generator over at most three rows.
    """
    s, e = resolve_range(start, end)
    counts = current_stage_counts(leads, activities, opportunities, touches)
    return (with_days(counts, s, e)
            .select("metric_date", "lead_stage", F.col("n").cast("int").alias("leads_in_stage")))


def lead_stage_snapshot_as_of(leads: DataFrame, activities: DataFrame, opportunities: DataFrame,
                              start, end) -> DataFrame:
    """Stage counts as they stood at the end of each day, three rows per day.

    Each lead row enters Unengaged on its creation day, moves on the day of its first touch
    (never before creation) and converts once it is touched and has an opportunity closed
    by that day. Those moves become +1/-1 events per (day, stage); a running sum per stage
    over the event days gives every day's counts. The window partitions are the three
    stages, each holding one row per distinct event day, so their size is bounded by the
    calendar, not by the number of leads.
    """
    s, e = resolve_range(start, end)
    created = (leads.where(F.col("created_at").isNotNull())
               .groupBy("lead_id", F.to_date("created_at").alias("created_day"))
               .agg(F.count(F.lit(1)).alias("n")))
    touch = first_touch_times(activities).select("lead_id", F.to_date("first_touch_at").alias("ft_day"))
    opp = (opportunities.where(F.col("lead_id").isNotNull() & F.col("close_date").isNotNull())
           .groupBy("lead_id").agg(F.min("close_date").alias("fo_day")))
    rows = created.join(touch, "lead_id", "left").join(opp, "lead_id", "left")
    # greatest() skips NULLs, so an untouched lead must keep t1 NULL explicitly.
    t1 = F.when(F.col("ft_day").isNotNull(), F.greatest(F.col("created_day"), F.col("ft_day")))
    t2 = F.col("fo_day")
    ev = F.struct
    events = F.array(
        ev(F.col("created_day").alias("d"), F.lit(UNENGAGED).alias("stage"), F.lit(1).alias("delta")),
        ev(t1.alias("d"), F.lit(UNENGAGED).alias("stage"), F.lit(-1).alias("delta")),
        ev(t1.alias("d"), F.when(F.col("fo_day").isNotNull() & (F.col("fo_day") <= t1), F.lit(CONVERTED))
           .otherwise(F.lit(ENGAGED)).alias("stage"), F.lit(1).alias("delta")),
        ev(F.when(F.col("fo_day") > t1, t2).alias("d"), F.lit(ENGAGED).alias("stage"), F.lit(-1).alias("delta")),
        ev(F.when(F.col("fo_day") > t1, t2).alias("d"), F.lit(CONVERTED).alias("stage"), F.lit(1).alias("delta")),
    )
    deltas = (rows.select("n", F.explode(events).alias("ev"))
              .where(F.col("ev.d").isNotNull() & (F.col("ev.d") <= F.lit(e)))
              .groupBy(F.col("ev.d").alias("metric_date"), F.col("ev.stage").alias("lead_stage"))
              .agg(F.sum(F.col("ev.delta") * F.col("n")).alias("delta")))
    spark = leads.sparkSession
    grid = with_days(spark.createDataFrame([(x,) for x in LEAD_STAGES], "lead_stage string"), s, e) \
        .withColumn("delta", F.lit(0).cast("bigint"))
    w = Window.partitionBy("lead_stage").orderBy("metric_date").rowsBetween(Window.unboundedPreceding, 0)
    return (deltas.unionByName(grid)
            .groupBy("metric_date", "lead_stage").agg(F.sum("delta").alias("delta"))
            .withColumn("leads_in_stage", F.sum("delta").over(w))
            .where(F.col("metric_date") >= F.lit(s))
            .select("metric_date", "lead_stage", F.col("leads_in_stage").cast("int").alias("leads_in_stage")))


def lead_interaction_counts(leads: DataFrame, reps: DataFrame, interactions: DataFrame,
                            ordered: bool = True) -> DataFrame:
    """Every lead with its creation time, owner's name and interaction count.

    Rows are distinct (lead_id, created_at, rep_name) groups of leads left-joined to reps.
    interaction_count is the number of (lead row, interaction) matches on lead_id with a
    non-NULL interaction_id, so a lead stored twice counts each interaction twice.
    Interactions are counted per lead before the join, so a lead with very many
    interactions adds no fan-out.
    """
    per_lead = (interactions
                .where(F.col("lead_id").isNotNull() & F.col("interaction_id").isNotNull())
                .groupBy("lead_id").agg(F.count(F.lit(1)).alias("n_interactions")))
    # Clustering lead rows by lead_id first lets the per-row count, the join with the
    # per-lead interaction counts and the final grouping share one shuffle of the leads.
    lead_rows = (leads.repartition("lead_id")
                 .groupBy("lead_id", "created_at", "rep_id").agg(F.count(F.lit(1)).alias("n_rows")))
    named = lead_rows.join(reps.select("rep_id", "rep_name"), "rep_id", "left")
    out = (named.join(per_lead, "lead_id", "left")
           .groupBy("lead_id", "created_at", "rep_name")
           .agg(F.sum(F.col("n_rows") * F.coalesce(F.col("n_interactions"), F.lit(0)))
                .cast("bigint").alias("interaction_count")))
    if ordered:
        out = out.orderBy(F.col("lead_id").asc_nulls_last())
    return out


def rep_interaction_totals(leads: DataFrame, reps: DataFrame, interactions: DataFrame) -> DataFrame:
    """Leads owned and interactions recorded on them per owning rep.

    A lead's rep is its owner when that is in reps, else -1 'Unassigned'. Reps owning no
    lead appear with zeros. interactions sums the per-lead interaction counts (lead rows
    times matching interactions), interactions_per_lead divides exactly.
    """
    per_lead = (interactions
                .where(F.col("lead_id").isNotNull() & F.col("interaction_id").isNotNull())
                .groupBy("lead_id").agg(F.count(F.lit(1)).alias("n_interactions")))
    owned = (leads.repartition("lead_id").groupBy("lead_id", "rep_id").agg(F.count(F.lit(1)).alias("n_rows"))
             .join(per_lead, "lead_id", "left")
             .groupBy("rep_id")
             .agg(F.sum("n_rows").alias("leads"),
                  F.sum(F.col("n_rows") * F.coalesce(F.col("n_interactions"), F.lit(0))).alias("interactions")))
    known = reps.select("rep_id", "rep_name", F.lit(True).alias("known"))
    mapped = (owned.join(known, "rep_id", "left")
              .select(F.when(F.col("known"), F.col("rep_id")).otherwise(F.lit(-1).cast("bigint")).alias("rep_id"),
                      F.when(F.col("known"), F.col("rep_name")).otherwise(F.lit("Unassigned")).alias("rep_name"),
                      "leads", "interactions"))
    idle = reps.select("rep_id", "rep_name", F.lit(0).cast("bigint").alias("leads"),
                       F.lit(0).cast("bigint").alias("interactions"))
    totals = (mapped.unionByName(idle)
              .groupBy("rep_id", "rep_name")
              .agg(F.sum("leads").cast("bigint").alias("leads"),
                   F.sum("interactions").cast("bigint").alias("interactions")))
    return totals.select("rep_id", "rep_name", "leads", "interactions",
                         exact_ratio("interactions", "leads", 12, 4).alias("interactions_per_lead"))


def converted_without_touch(leads: DataFrame, activities: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Leads with an opportunity but no timed activity (the stage snapshot's Unengaged
    converts), with their owner, opportunity count and pipeline, over all history."""
    owners = leads.groupBy("lead_id").agg(F.max("rep_id").alias("rep_id"))
    opps = (opportunities.where(F.col("lead_id").isNotNull())
            .groupBy("lead_id")
            .agg(F.count(F.lit(1)).alias("opportunities"),
                 F.coalesce(F.sum("amount"), F.lit(0)).alias("pipeline_amount")))
    return (owners.join(opps, "lead_id", "inner")
            .join(_touched_ids(activities), "lead_id", "left_anti")
            .select("lead_id", "rep_id", F.col("opportunities").cast("bigint"),
                    F.col("pipeline_amount").cast("decimal(16,2)")))


def lead_status_snapshot(leads: DataFrame, start, end) -> DataFrame:
    """Lead rows per current status label on each day, with their mean age in whole days.

    Age on day d is max(0, d - date(created_at)); rows without created_at are counted but
    left out of the mean. Instead of pairing every lead with every day, leads are counted
    per (label, creation day); then for each day
    sum of ages = d * N(created <= d) - sum(n * created_day over created <= d),
    a running sum per label whose window holds one row per distinct day.
    """
    s, e = resolve_range(start, end)
    lab = label_or_unknown("status").alias("status")
    per_day = (leads.groupBy(lab, F.to_date("created_at").alias("created_day"))
               .agg(F.count(F.lit(1)).alias("n")))
    totals = per_day.groupBy("status").agg(
        F.sum("n").alias("leads_in_status"),
        F.sum(F.when(F.col("created_day").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("n_dated"))
    dated = per_day.where(F.col("created_day").isNotNull())
    events = dated.select("status", F.col("created_day").alias("day"),
                          F.col("n").alias("dn"),
                          (F.col("n") * F.unix_date("created_day")).alias("dsum"))
    grid = (with_days(totals.select("status"), s, e, "day")
            .withColumn("dn", F.lit(0).cast("bigint")).withColumn("dsum", F.lit(0).cast("bigint")))
    w = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = (events.where(F.col("day") <= F.lit(e)).unionByName(grid)
               .groupBy("status", "day").agg(F.sum("dn").alias("dn"), F.sum("dsum").alias("dsum"))
               .withColumn("n_le", F.sum("dn").over(w))
               .withColumn("s_le", F.sum("dsum").over(w))
               .where(F.col("day") >= F.lit(s)))
    age_sum = F.col("n_le") * F.unix_date("day") - F.col("s_le")
    return (running.join(totals, "status")
            .select(F.col("day").alias("metric_date"), "status",
                    F.col("leads_in_status").cast("int").alias("leads_in_status"),
                    exact_ratio(age_sum, "n_dated", 12, 4).alias("avg_age_days")))


def lead_source_conversion(leads: DataFrame, opportunities: DataFrame, start, end) -> DataFrame:
    """For lead rows created in the range, per source label: how many reached any
    opportunity and how many one whose stage name says won, with exact shares."""
    s, e = resolve_range(start, end)
    cohort = (leads.where(ts_in_days("created_at", s, e))
              .select("lead_id", label_or_unknown("lead_source").alias("lead_source")))
    cohort_ids = cohort.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    flags = (opportunities.join(cohort_ids, "lead_id", "left_semi")
             .groupBy("lead_id")
             .agg(F.lit(True).alias("converted"), F.max(is_won("stage_name")).alias("won")))
    agg = (cohort.join(flags, "lead_id", "left")
           .groupBy("lead_source")
           .agg(F.count(F.lit(1)).alias("leads"),
                F.count_if(F.coalesce(F.col("converted"), F.lit(False))).alias("converted_leads"),
                F.count_if(F.coalesce(F.col("won"), F.lit(False))).alias("won_leads")))
    return agg.select("lead_source", F.col("leads").cast("bigint"), F.col("converted_leads").cast("bigint"),
                      F.col("won_leads").cast("bigint"),
                      exact_ratio("converted_leads", "leads", 9, 4).alias("conversion_rate"),
                      exact_ratio("won_leads", "leads", 9, 4).alias("win_rate"))


def first_touch_latency(leads: DataFrame, activities: DataFrame, start, end, by: F.Column) -> DataFrame:
    """Leads created per day and group, how many were ever touched and the exact mean
    days from creation to first touch (negative when touched before creation)."""
    s, e = resolve_range(start, end)
    created = leads.where(ts_in_days("created_at", s, e))
    joined = created.join(_first_touch_of(created, activities), "lead_id", "left")
    micros = micros_between("created_at", "first_touch_at")
    agg = (joined.groupBy(F.to_date("created_at").alias("metric_date"), by)
           .agg(F.count(F.lit(1)).alias("leads_created"),
                F.count("first_touch_at").alias("leads_touched"),
                F.sum(micros).alias("touch_micros")))
    return agg


def touch_latency_values(leads: DataFrame, activities: DataFrame, start, end) -> DataFrame:
    """One value per lead row created in range with a first touch: fractional days."""
    s, e = resolve_range(start, end)
    created = leads.where(ts_in_days("created_at", s, e))
    return (created.join(_first_touch_of(created, activities), "lead_id", "inner")
            .select(F.to_date("created_at").alias("metric_date"),
                    (micros_between("created_at", "first_touch_at").cast("double") / 86_400_000_000.0)
                    .alias("days")))


__all__ = [
    "LEAD_STAGES", "first_touch_times", "first_touch", "lead_stages", "current_stage_counts",
    "lead_stage_snapshot_daily", "lead_stage_snapshot_as_of", "lead_interaction_counts",
    "rep_interaction_totals", "converted_without_touch", "lead_status_snapshot",
    "lead_source_conversion", "first_touch_latency", "touch_latency_values",
]
