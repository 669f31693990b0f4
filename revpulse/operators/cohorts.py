"""Leads followed from the month they were created in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.arith import exact_ratio
from revpulse.functions.dates import as_date


def _month(day) -> F.Column:
    return F.year(day) * 12 + F.month(day)


def lead_cohort_conversion(leads: DataFrame, opportunities: DataFrame, opportunity_versions: DataFrame, first_month, last_month) -> DataFrame:
    """Per month of creation and further month: the leads that had an opportunity by then, and their share.

    An opportunity exists from its first saved version; one without versions is ignored. An
    opportunity older than its lead counts from the lead's first month. Repeated rows count once,
    and leads without a creation time belong to no month.
    """
    first, last = as_date(first_month).replace(day=1), as_date(last_month).replace(day=1)
    created = opportunity_versions.groupBy("opp_id").agg(F.min("saved_at").alias("saved_at"))
    converted = (opportunities.where("lead_id IS NOT NULL").select("opp_id", "lead_id").join(created, "opp_id")
                 .groupBy("lead_id").agg(F.min("saved_at").alias("saved_at")))
    members = (leads.select("lead_id", F.to_date(F.trunc("created_at", "month")).alias("cohort_month"))
               .where(F.col("cohort_month").between(F.lit(first), F.lit(last))).distinct())
    after = F.greatest(_month("saved_at") - _month("cohort_month"), F.when(F.col("saved_at").isNotNull(), 0))
    counts = members.join(converted, "lead_id", "left").groupBy("cohort_month", after.alias("after")).agg(F.count(F.lit(1)).alias("leads"))
    # A cohort has one count per month at most.
    cohorts = counts.groupBy("cohort_month").agg(F.sum("leads").alias("leads"), F.collect_list(F.struct("after", "leads")).alias("counts"))
    rows = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), _month(F.lit(last)) - _month("cohort_month"))))
    so_far = F.aggregate(F.filter("counts", lambda c: c.after <= F.col("months_since")), F.lit(0).cast("bigint"), lambda total, c: total + c.leads)
    return rows.withColumn("converted", so_far).select(
        "cohort_month", "months_since", "leads", "converted", exact_ratio("converted", "leads", 9).alias("conversion_rate"))
