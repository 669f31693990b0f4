"""Forecast of daily funnel measures from their weekday pattern."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("opps_created", "revenue_won")
#: Lengths of history to choose from, in weeks, and past forecasts that each is judged by.
WEEKS, TRIALS = (4, 8, 13, 26), 6


def weekday_forecast(funnel: DataFrame, first: dt.date, days: int = 30, measures: Sequence[str] = MEASURES,
                     weeks: Sequence[int] = WEEKS, trials: int = TRIALS) -> DataFrame:
    """One row for each of the ``days`` from ``first`` on and each measure of the daily funnel.

    ``forecast`` is the measure's mean on that weekday over the last weeks before ``first``. How
    many weeks (``weeks_used``) is decided by trial: the same forecast is made for earlier stretches
    of as many days, from nothing but the days before each, and the history with the smallest mean
    absolute error wins, the shorter one among equals. That error is ``expected_error``; it is NULL
    when no trial has its whole history, and the shortest history is then used. ``funnel`` has one
    row per day; a weekday without any history has no rows.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    history = funnel.where(F.col("metric_date") < F.lit(first)).select("metric_date", F.inline(values))
    starts = [first - dt.timedelta(days=days * k) for k in range(trials + 1)]
    plans = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(w).alias("weeks")) for s in starts for w in weeks])
    # Each day counts in the plans whose history it belongs to: at most a few dozen per day.
    used = (history.select("*", F.inline(plans))
            .where((F.col("metric_date") < F.col("start")) & (F.col("metric_date") >= F.date_sub("start", F.col("weeks") * 7))))
    means = used.groupBy("measure", "start", "weeks", F.weekday("metric_date").alias("weekday")).agg(
        F.avg("value").alias("forecast"), F.count(F.lit(1)).alias("n"))
    ahead = means.withColumn("metric_date", F.explode(F.expr(f"sequence(start, date_add(start, {days - 1}))"))).where("weekday(metric_date) = weekday")
    tried = (ahead.where(F.col("start") < F.lit(first))
             .join(history, ["measure", "metric_date"]).groupBy("measure", "weeks")
             .agg(F.avg(F.abs(F.col("value") - F.col("forecast"))).alias("error"), F.min(F.col("n") >= F.col("weeks")).alias("whole")))
    best = (tried.groupBy("measure").agg(F.min(F.when(F.col("whole"), F.struct("error", "weeks"))).alias("best"))
            .select("measure", F.coalesce("best.weeks", F.lit(min(weeks))).alias("weeks"), F.col("best.error").alias("expected_error")))
    shortest = history.select("measure").distinct().select("measure", F.lit(min(weeks)).alias("shortest"))
    chosen = shortest.join(best, "measure", "left").select("measure", F.coalesce("weeks", "shortest").alias("weeks"), "expected_error")
    return (ahead.where(F.col("start") == F.lit(first)).join(chosen, ["measure", "weeks"])
            .select("metric_date", "measure", "forecast", "expected_error", F.col("weeks").alias("weeks_used")))
