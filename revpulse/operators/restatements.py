"""How far a day's funnel figures move after they were first reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revpulse.functions.dates import day_spine, days_in_range, resolve_range
from revpulse.functions.text import is_won

MEASURES = {"leads_engaged": "bigint", "opps_created": "bigint", "opps_won": "bigint", "revenue_won": "decimal(18,2)"}


def _shifts(rows: DataFrame, now: Column, before: Column, day: str, **measures) -> DataFrame:
    """What each change in knowledge adds to the day it now counts on and takes from the day before it."""
    sides = F.array(F.struct(now.alias("fact"), F.lit(1).alias("sign")), F.struct(before.alias("fact"), F.lit(-1).alias("sign")))
    return rows.select("learnt", F.explode(sides).alias("side")).select(
        "learnt", F.col(f"side.fact.{day}").alias("metric_date"),
        *[(measures.get(m, F.lit(0)) * F.col("side.sign")).cast(kind).alias(m) for m, kind in MEASURES.items()])


def funnel_restatements(leads: DataFrame, activities: DataFrame, opportunity_versions: DataFrame, start, end) -> DataFrame:
    """Per day: four funnel measures as reported the next morning, as known today, and the day they settled.

    A morning's report knows the activities logged and the opportunity versions saved on earlier
    days. A lead is engaged on the day of its earliest known activity; an opportunity counts on its
    close date as of its last known version. ``settled_on`` is the first morning from which every
    report gives today's figures.

    Each lead or opportunity adds a row only for days on which something new was learnt of it. These
    are summed per metric day and report day, so later steps hold at most one row per pair of days.
    """
    s, e = resolve_range(start, end)
    fact = F.col("fact")

    touches = (activities.where("lead_id IS NOT NULL AND activity_ts IS NOT NULL")
               .groupBy("lead_id", F.to_date("logged_at").alias("learnt")).agg(F.min(F.to_date("activity_ts")).alias("day"))
               .join(leads.select("lead_id"), "lead_id", "left_semi"))
    by_learnt = Window.partitionBy("lead_id").orderBy("learnt")
    first = touches.select("learnt", F.struct(F.min("day").over(by_learnt).alias("day")).alias("fact"),
                           F.struct(F.min("day").over(by_learnt.rowsBetween(Window.unboundedPreceding, -1)).alias("day")).alias("before"))
    engaged = _shifts(first.where("before.day IS NULL OR fact.day < before.day"), fact, F.col("before"), "day", leads_engaged=F.lit(1))

    state = F.struct("close_date", is_won().alias("won"), F.coalesce("amount", F.lit(0)).alias("amount"))
    deals = (opportunity_versions.groupBy("opp_id", F.to_date("saved_at").alias("learnt"))
             .agg(F.max_by(state, F.struct("saved_at", "version_id")).alias("fact"))
             .withColumn("before", F.lag("fact").over(Window.partitionBy("opp_id").orderBy("learnt"))))
    won = F.col("side.fact.won")
    closing = _shifts(deals, fact, F.col("before"), "close_date", opps_created=F.lit(1), opps_won=won.cast("int"),
                      revenue_won=F.when(won, F.col("side.fact.amount")).otherwise(0))

    morning = F.date_add("metric_date", 1)
    moves = (engaged.unionByName(closing).where(days_in_range("metric_date", s, e))
             .groupBy("metric_date", F.greatest(F.date_add("learnt", 1), morning).alias("reported"))
             .agg(*[F.sum(m).alias(m) for m in MEASURES]))
    # A report changes a day for good where it and the later ones do not cancel out.
    to_come = Window.partitionBy("metric_date").orderBy("reported").rowsBetween(0, Window.unboundedFollowing)
    unsettled = reduce(Column.__or__, [F.sum(m).over(to_come) != 0 for m in MEASURES])
    days = moves.withColumn("unsettled", unsettled).groupBy("metric_date").agg(
        *[F.sum(F.when(F.col("reported") == morning, F.col(m))).alias(f"{m}_first") for m in MEASURES],
        *[F.sum(m).alias(f"{m}_final") for m in MEASURES],
        F.max(F.when(F.col("unsettled"), F.col("reported"))).alias("settled_on"))
    return day_spine(leads.sparkSession, s, e).join(days, "metric_date", "left").select(
        "metric_date", *[F.coalesce(f"{m}_{when}", F.lit(0)).cast(kind).alias(f"{m}_{when}")
                         for m, kind in MEASURES.items() for when in ("first", "final")],
        F.coalesce("settled_on", morning).alias("settled_on"))
