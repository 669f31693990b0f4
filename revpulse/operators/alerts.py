"""Alerts on daily funnel measures that leave their usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revpulse.functions.arith import exact_ratio

MEASURES = ("leads_created", "leads_engaged", "opps_created", "pipeline_created")
WEEKS = 8


def funnel_day_alerts(funnel: DataFrame, measures=MEASURES, weeks: int = WEEKS) -> DataFrame:
    """Days of the daily funnel on which a measure is less than half ('low') or more than twice
    ('high') its mean on the same weekday in the weeks before.

    Days with fewer such weeks in ``funnel`` are not judged, and a negative mean gives no alert.
    Values are compared exactly, as whole hundredths. ``funnel`` has one row per day, so a window
    holds a weekday of the calendar.
    """
    cents = [F.struct(F.lit(m).alias("measure"), (F.col(m).cast("decimal(18,2)") * 100).cast("decimal(20,0)").alias("cents")) for m in measures]
    rows = funnel.select("metric_date", F.inline(F.array(*cents)))
    before = Window.partitionBy("measure", F.weekday("metric_date")).orderBy("metric_date").rowsBetween(-weeks, -1)
    judged = rows.select("*", F.count(F.lit(1)).over(before).alias("n"), F.sum("cents").over(before).alias("usual")).where(
        (F.col("n") == weeks) & (F.col("usual") >= 0))
    value = F.col("cents") * weeks
    direction = F.when(value * 2 < F.col("usual"), "low").when(value > F.col("usual") * 2, "high")
    return judged.select("metric_date", "measure", (F.col("cents") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(18,2)").alias("value"),
                         exact_ratio("usual", F.lit(100 * weeks), 18, 4).alias("baseline"), direction.alias("direction")).where("direction IS NOT NULL")
