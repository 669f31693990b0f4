"""Per-rep metrics: efficiency, activity, pipeline and their reconciliation with the funnel.

Activities are aggregated by (day, rep) before any join: the marketing-automation user
alone can hold a tenth of all rows, and partial aggregation turns that hot key into one
row per map task. Opportunities are aggregated by (close day, lead) before they meet the
lead owners, so a lead with very many opportunities adds no fan-out either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.arith import exact_ratio
from revpulse.functions.dates import days_in_range, resolve_range, ts_in_days, with_days
from revpulse.functions.text import code_equals, is_lost, is_won
from revpulse.operators.funnel import leads_of

UNASSIGNED_ID = -1
UNASSIGNED_NAME = "Unassigned"
_MONEY = "decimal(38,2)"


def attributed_opportunities(opportunities: DataFrame, leads: DataFrame) -> DataFrame:
    """Each (opportunity row, lead row) pair sharing a non-NULL lead_id, credited to the
    lead row's owner and flagged won / lost from the stage name. Unmatched opportunities
    drop out; repeated rows on either side multiply, as an inner join does."""
    owners = leads.where(F.col("lead_id").isNotNull()).select("lead_id", "rep_id")
    return (opportunities.where(F.col("lead_id").isNotNull())
            .select("opp_id", "lead_id", "amount", "close_date", "stage_name")
            .join(owners, "lead_id", "inner")
            .select("opp_id", "lead_id", "amount", "close_date", "stage_name", "rep_id",
                    is_won().alias("is_won"), is_lost().alias("is_lost")))


def _opps_by_day_and_lead(opportunities: DataFrame, start, end) -> DataFrame:
    return (opportunities.where(days_in_range("close_date", start, end) & F.col("lead_id").isNotNull())
            .groupBy(F.col("close_date").alias("metric_date"), "lead_id")
            .agg(F.count(F.lit(1)).alias("n_opps"),
                 F.sum("amount").alias("amount"),
                 F.sum(F.when(is_won(), F.col("amount"))).alias("won_amount")))


def _lead_owner_rows(leads: DataFrame) -> DataFrame:
    """Lead rows per (lead_id, owner); each pairs with every opportunity of the lead."""
    return (leads.where(F.col("lead_id").isNotNull() & F.col("rep_id").isNotNull())
            .groupBy("lead_id", "rep_id").agg(F.count(F.lit(1)).alias("n_rows")))


def _efficiency_parts(reps, leads, activities, opportunities, start, end, by_day: bool) -> DataFrame:
    """Union of per-(day, rep) partial counts from every source plus one marker row per
    reps row, summed in a single aggregation instead of a chain of joins."""
    keys = ["metric_date", "rep_id"] if by_day else ["rep_id"]
    zero, zmoney = F.lit(0).cast("bigint"), F.lit(0).cast(_MONEY)

    def shape(df, reps_rows=zero, touches=zero, leads_created=zero, opps=zero, pipe=zmoney, won=zmoney):
        return df.select(*keys, reps_rows.alias("reps_rows"), touches.alias("touches"),
                         leads_created.alias("leads_created"), opps.alias("opps_created"),
                         pipe.alias("pipeline_created"), won.alias("revenue_won"))

    touches = (activities.where(ts_in_days("activity_ts", start, end) & F.col("rep_id").isNotNull())
               .groupBy(F.to_date("activity_ts").alias("metric_date"), "rep_id")
               .agg(F.count(F.lit(1)).alias("n")))
    created = (leads.where(ts_in_days("created_at", start, end) & F.col("rep_id").isNotNull())
               .groupBy(F.to_date("created_at").alias("metric_date"), "rep_id")
               .agg(F.count(F.lit(1)).alias("n")))
    per_lead = _opps_by_day_and_lead(opportunities, start, end)
    pairs = (per_lead
             .join(_lead_owner_rows(leads_of(leads, per_lead)), "lead_id", "inner")
             .groupBy("metric_date", "rep_id")
             .agg(F.sum(F.col("n_opps") * F.col("n_rows")).alias("opps"),
                  F.sum(F.col("amount") * F.col("n_rows")).alias("pipe"),
                  F.sum(F.col("won_amount") * F.col("n_rows")).alias("won")))
    marker = reps.select("rep_id")
    if by_day:
        marker = with_days(marker, start, end)
    parts = (shape(marker, reps_rows=F.lit(1).cast("bigint"))
             .unionByName(shape(touches, touches=F.col("n")))
             .unionByName(shape(created, leads_created=F.col("n")))
             .unionByName(shape(pairs, opps=F.col("opps"),
                                pipe=F.coalesce(F.col("pipe"), zmoney).cast(_MONEY),
                                won=F.coalesce(F.col("won"), zmoney).cast(_MONEY))))
    totals = (parts.groupBy(*keys)
              .agg(F.sum("reps_rows").alias("reps_rows"),
                   *[F.sum(c).alias(c) for c in ("touches", "leads_created", "opps_created",
                                                 "pipeline_created", "revenue_won")])
              .where(F.col("reps_rows") > 0))
    # One output row per reps row, as a left join from reps would give.
    return totals.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("reps_rows").cast("int")))) \
        .drop("_copy", "reps_rows")


def rep_efficiency_daily(reps: DataFrame, leads: DataFrame, activities: DataFrame,
                         opportunities: DataFrame, start, end) -> DataFrame:
    """One row per reps row and day, idle reps included.

    touches count activities by the acting rep; leads_created counts leads by owner;
    opportunities, pipeline and won revenue are credited through the lead owner, one per
    (opportunity row, lead row) pair. Rows whose rep is NULL or not in reps appear nowhere.
    """
    s, e = resolve_range(start, end)
    t = _efficiency_parts(reps, leads, activities, opportunities, s, e, by_day=True)
    return t.select("metric_date", "rep_id",
                    F.col("touches").cast("int").alias("touches"),
                    F.col("leads_created").cast("int").alias("leads_created"),
                    F.col("opps_created").cast("int").alias("opps_created"),
                    F.col("pipeline_created").cast("decimal(14,2)").alias("pipeline_created"),
                    F.col("revenue_won").cast("decimal(14,2)").alias("revenue_won"),
                    exact_ratio("touches", "opps_created", 12, 4).alias("touches_per_opp"))


def rep_efficiency_range_totals(reps: DataFrame, leads: DataFrame, activities: DataFrame,
                                opportunities: DataFrame, start, end) -> DataFrame:
    """A rep scorecard for the whole range: sums of the daily measures and pooled
    touches per opportunity, one row per reps row."""
    s, e = resolve_range(start, end)
    t = _efficiency_parts(reps, leads, activities, opportunities, s, e, by_day=False)
    return t.select("rep_id",
                    *[F.col(c).cast("bigint").alias(c) for c in ("touches", "leads_created", "opps_created")],
                    F.col("pipeline_created").cast("decimal(16,2)").alias("pipeline_created"),
                    F.col("revenue_won").cast("decimal(16,2)").alias("revenue_won"),
                    exact_ratio("touches", "opps_created", 12, 4).alias("touches_per_opp"))


def _with_rep_or_unassigned(df: DataFrame, reps: DataFrame, rep_col: str) -> DataFrame:
    """Replace ``rep_col`` by the rep when it is in reps, else -1 'Unassigned'."""
    known = reps.select(F.col("rep_id").alias("_rid"), F.col("rep_name").alias("_rname"),
                        F.lit(True).alias("_known"))
    j = df.join(known, df[rep_col] == known["_rid"], "left")
    return (j.withColumn("rep_name", F.when(F.col("_known"), F.col("_rname")).otherwise(F.lit(UNASSIGNED_NAME)))
            .withColumn(rep_col, F.when(F.col("_known"), F.col(rep_col))
                        .otherwise(F.lit(UNASSIGNED_ID).cast("bigint")))
            .drop("_rid", "_rname", "_known"))


def rep_daily_activity(activities: DataFrame, reps: DataFrame, start, end) -> DataFrame:
    """Calls, emails, meetings and all activities per rep and day; activity by NULL or
    unknown reps goes to -1 'Unassigned'. Only (day, rep) pairs with activity appear."""
    s, e = resolve_range(start, end)
    per_rep = (activities.where(ts_in_days("activity_ts", s, e))
               .groupBy(F.to_date("activity_ts").alias("metric_date"), "rep_id")
               .agg(F.count_if(code_equals("activity_type", "call")).alias("calls"),
                    F.count_if(code_equals("activity_type", "email")).alias("emails"),
                    F.count_if(code_equals("activity_type", "meeting")).alias("meetings"),
                    F.count(F.lit(1)).alias("total_activities")))
    return activity_counts_by_rep(per_rep, reps)


def activity_counts_by_rep(per_rep: DataFrame, reps: DataFrame) -> DataFrame:
    """Map pre-aggregated (metric_date, rep_id) activity counts onto reps or Unassigned."""
    mapped = _with_rep_or_unassigned(per_rep, reps, "rep_id")
    return (mapped.groupBy("metric_date", "rep_id", "rep_name")
            .agg(*[F.sum(c).cast("int").alias(c) for c in ("calls", "emails", "meetings", "total_activities")]))


def _lead_owner(leads: DataFrame) -> DataFrame:
    """One owner per lead_id (rows sharing a lead_id are copies and agree)."""
    return leads.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.max("rep_id").alias("owner"))


def rep_daily_opportunities(opportunities: DataFrame, leads: DataFrame, reps: DataFrame,
                            start, end) -> DataFrame:
    """Opportunities, pipeline, won count and won revenue per rep and close day. Each
    opportunity row counts once, credited to its lead's owner, or to -1 'Unassigned' when
    the lead or owner is missing or unknown."""
    s, e = resolve_range(start, end)
    per_lead = (opportunities.where(days_in_range("close_date", s, e))
                .groupBy(F.col("close_date").alias("metric_date"), "lead_id")
                .agg(F.count(F.lit(1)).alias("opps_created"),
                     F.sum("amount").alias("pipeline_created"),
                     F.count_if(is_won()).alias("opps_won"),
                     F.sum(F.when(is_won(), F.col("amount"))).alias("revenue_won")))
    owned = per_lead.join(_lead_owner(leads_of(leads, per_lead)), "lead_id", "left").withColumnRenamed("owner", "rep_id")
    mapped = _with_rep_or_unassigned(owned, reps, "rep_id")
    zero = F.lit(0).cast(_MONEY)
    return (mapped.groupBy("metric_date", "rep_id", "rep_name")
            .agg(F.sum("opps_created").cast("int").alias("opps_created"),
                 F.coalesce(F.sum("pipeline_created"), zero).cast("decimal(14,2)").alias("pipeline_created"),
                 F.sum("opps_won").cast("int").alias("opps_won"),
                 F.coalesce(F.sum("revenue_won"), zero).cast("decimal(14,2)").alias("revenue_won")))


def rep_daily_metrics(activities: DataFrame, opportunities: DataFrame, leads: DataFrame,
                      reps: DataFrame, start, end) -> DataFrame:
    """Activity and pipeline per rep and day in one zero-filled row, Unassigned included.
    The two sides are stacked and summed instead of full-outer-joined."""
    act = rep_daily_activity(activities, reps, start, end)
    opp = rep_daily_opportunities(opportunities, leads, reps, start, end)
    z, zm = F.lit(0).cast("bigint"), F.lit(0).cast(_MONEY)
    a = act.select("metric_date", "rep_id", F.col("calls").cast("bigint").alias("calls_made"),
                   F.col("emails").cast("bigint").alias("emails_sent"),
                   F.col("meetings").cast("bigint").alias("meetings_held"),
                   z.alias("opps_created"), z.alias("deals_won"), zm.alias("revenue_won"))
    o = opp.select("metric_date", "rep_id", z.alias("calls_made"), z.alias("emails_sent"), z.alias("meetings_held"),
                   F.col("opps_created").cast("bigint"), F.col("opps_won").cast("bigint").alias("deals_won"),
                   F.col("revenue_won").cast(_MONEY))
    t = a.unionByName(o).groupBy("metric_date", "rep_id").agg(
        *[F.sum(c).cast("int").alias(c) for c in ("calls_made", "emails_sent", "meetings_held",
                                                  "opps_created", "deals_won")],
        F.sum("revenue_won").cast("decimal(12,2)").alias("revenue_won"))
    return t


def rep_funnel_reconciliation(opportunities: DataFrame, leads: DataFrame, reps: DataFrame,
                              start, end) -> DataFrame:
    """Per day: the funnel's opportunity and pipeline totals, what rep efficiency credits
    to reps, and the uncredited part (no lead, no owner, or an owner not in reps)."""
    s, e = resolve_range(start, end)
    spark = leads.sparkSession
    known = reps.select("rep_id").distinct()
    per_lead = _opps_by_day_and_lead(opportunities, s, e)
    credit_rows = (leads_of(leads, per_lead)
                   .join(known, "rep_id", "left_semi")
                   .groupBy("lead_id").agg(F.count(F.lit(1)).alias("n_credit")))
    no_lead = (opportunities.where(days_in_range("close_date", s, e) & F.col("lead_id").isNull())
               .groupBy(F.col("close_date").alias("metric_date"))
               .agg(F.count(F.lit(1)).alias("n_opps"), F.sum("amount").alias("amount")))
    j = per_lead.join(credit_rows, "lead_id", "left")
    zm = F.lit(0).cast(_MONEY)
    credited = F.coalesce(F.col("n_credit"), F.lit(0))
    by_day = (j.groupBy("metric_date")
              .agg(F.sum("n_opps").alias("lead_opps"),
                   F.coalesce(F.sum("amount"), zm).alias("lead_pipe"),
                   F.sum(F.col("n_opps") * credited).alias("opps_credited"),
                   F.coalesce(F.sum(F.col("amount") * credited), zm).alias("pipeline_credited"),
                   F.sum(F.when(credited == 0, F.col("n_opps")).otherwise(0)).alias("lead_uncredited"),
                   F.coalesce(F.sum(F.when(credited == 0, F.col("amount"))), zm).alias("lead_uncredited_pipe")))
    from revpulse.functions.dates import day_spine
    spine = day_spine(spark, s, e)  # both aggregates hold at most one row per day
    r = spine.join(F.broadcast(by_day), "metric_date", "left").join(F.broadcast(no_lead), "metric_date", "left")
    z = F.lit(0)
    return r.select(
        "metric_date",
        (F.coalesce("lead_opps", z) + F.coalesce("n_opps", z)).cast("bigint").alias("opps_total"),
        F.coalesce("opps_credited", z).cast("bigint").alias("opps_credited"),
        (F.coalesce("lead_uncredited", z) + F.coalesce("n_opps", z)).cast("bigint").alias("opps_uncredited"),
        (F.coalesce("lead_pipe", zm) + F.coalesce("amount", zm)).cast("decimal(16,2)").alias("pipeline_total"),
        F.coalesce("pipeline_credited", zm).cast("decimal(16,2)").alias("pipeline_credited"),
        (F.coalesce("lead_uncredited_pipe", zm) + F.coalesce("amount", zm)).cast("decimal(16,2)")
        .alias("pipeline_uncredited"))
