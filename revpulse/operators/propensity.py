"""Likelihood that an open lead reaches an opportunity, learnt from how earlier leads went on."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revpulse.functions.text import code_equals, label_or_unknown
from revpulse.session import scratch_path

#: Ages in days at which earlier leads are looked back on.
AGES = (0, 3, 7, 14, 30, 60, 120, 240)
INPUTS = ["lead_source", "owner", "age", "age_band", "activities", "interactions"]


def first_opportunity_days(opportunities: DataFrame, opportunity_versions: DataFrame) -> DataFrame:
    """The day each lead got its first opportunity. An opportunity carries no creation time, so its
    earliest saved version dates it, or its last change where no version was kept."""
    saved = opportunity_versions.groupBy("opp_id").agg(F.min("saved_at").alias("saved_at"))
    return (opportunities.where(F.col("lead_id").isNotNull()).join(saved, "opp_id", "left").groupBy("lead_id")
            .agg(F.to_date(F.min(F.coalesce("saved_at", "modified_at"))).alias("converted_on")))


def _touch_days(activities: DataFrame, interactions: DataFrame) -> DataFrame:
    """Activities and interactions per lead and the day on which they were known, so a lead with
    very many of them has no more rows than days. Copies of an activity count once."""
    logged = activities.where(F.col("lead_id").isNotNull()).groupBy("lead_id", F.to_date(F.greatest("activity_ts", "logged_at")).alias("day")).agg(
        F.count_distinct("activity_id").alias("activities"), F.lit(0).cast("long").alias("interactions"))
    reached = interactions.where(F.col("lead_id").isNotNull()).groupBy("lead_id", F.to_date("interaction_ts").alias("day")).agg(
        F.lit(0).cast("long").alias("activities"), F.count(F.lit(1)).alias("interactions"))
    return logged.unionByName(reached)


def lead_moments(leads: DataFrame, activities: DataFrame, interactions: DataFrame, opportunities: DataFrame,
                 opportunity_versions: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """Leads as they stood at the end of single days, while they had no opportunity.

    Each lead has one row for ``as_of`` (``converts`` is NULL) and one for each of ``AGES`` that it
    reached at least ``horizon`` days before; ``converts`` then tells whether an opportunity came
    within that time. Counts hold only what was known on the day.
    """
    today = F.lit(as_of)
    created = F.coalesce(F.to_date("created_at"), F.least(F.to_date("modified_at"), today))
    known = (leads.dropDuplicates(["lead_id"]).withColumn("created_on", created).where(F.col("created_on") <= today)
             .select("lead_id", "rep_id", "status", label_or_unknown("lead_source").alias("lead_source"), "created_on"))
    days = [F.date_add("created_on", a) for a in AGES] + [today]

    def by(day: Column, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("day") <= day, F.col(kind))), F.lit(0)).alias(kind)

    counts = (_touch_days(activities, interactions).join(known.select("lead_id", "created_on"), "lead_id").groupBy("lead_id")
              .agg(F.array(*[F.struct(by(day, "activities"), by(day, "interactions")) for day in days]).alias("counts")))
    moments = (known.join(counts, "lead_id", "left").join(first_opportunity_days(opportunities, opportunity_versions), "lead_id", "left")
               .select("*", F.posexplode(F.array(*days)).alias("k", "day")))
    ahead = F.date_add("day", horizon)
    is_today = F.col("k") == len(AGES)
    return (moments.where((is_today | (ahead <= today)) & (F.col("converted_on").isNull() | (F.col("converted_on") > F.col("day"))))
            .select("lead_id", "rep_id", "status", "lead_source", F.datediff("day", "created_on").alias("age_days"),
                    *[F.coalesce(F.get("counts", "k")[c], F.lit(0)).alias(c) for c in ("activities", "interactions")],
                    F.when(~is_today, F.coalesce(F.col("converted_on") <= ahead, F.lit(False))).alias("converts")))


def lead_conversion_propensity(leads: DataFrame, activities: DataFrame, interactions: DataFrame, opportunities: DataFrame,
                               opportunity_versions: DataFrame, as_of: dt.date, horizon: int = 90) -> DataFrame:
    """One row per open lead: the likelihood of an opportunity within ``horizon`` days after ``as_of``.

    A lead is open when it has no opportunity by ``as_of`` and is not disqualified. A logistic
    regression over source, owner, age, activities and interactions learns from leads whose next
    ``horizon`` days have passed by ``as_of``, so nothing later takes part. The stored status is no
    input: it tells where a lead stands today, not where earlier ones stood. The fewer leads a source
    or an owner has, the less it moves a score. Without earlier leads ``score`` is NULL. A lead
    without a creation time counts from its last change; rows that share a lead_id are copies.
    """
    spark = leads.sparkSession
    path = scratch_path(spark, "propensity")
    lead_moments(leads, activities, interactions, opportunities, opportunity_versions, as_of, horizon).write.parquet(path)
    moments = spark.read.parquet(path)
    inputs = moments.select("*", F.coalesce(F.col("rep_id").cast("string"), F.lit("none")).alias("owner"), F.log1p("age_days").alias("age"),
                            sum((F.col("age_days") >= a).cast("int") for a in AGES).cast("string").alias("age_band")).withColumns(
        {c: F.log1p(c) for c in ("activities", "interactions")})
    columns = FeatureHasher(inputCols=INPUTS, outputCol="features")
    earlier = inputs.where("converts IS NOT NULL").select(*INPUTS, F.col("converts").cast("double").alias("label"))
    still_open = inputs.where(F.col("converts").isNull() & ~code_equals("status", "disqualified"))
    result = ["lead_id", "rep_id", "lead_source", "age_days"]
    n = earlier.count()
    if not n:
        return still_open.select(*result, F.lit(None).cast("double").alias("score"))
    # A penalty of 1/n is a standard normal prior on each weight, whatever the number of leads.
    model = LogisticRegression(regParam=1 / n, standardization=False).fit(columns.transform(earlier))
    return model.transform(columns.transform(still_open)).select(*result, vector_to_array("probability")[1].alias("score"))
