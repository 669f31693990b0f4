"""Weekday forecasts: exact on a made-up pattern, and better than plain guesses on held-out days."""

from __future__ import annotations

import datetime as dt
import os

from revpulse import jobs
from revpulse.operators.forecast import weekday_forecast

FIRST = dt.date(2025, 12, 1)
SCHEMA = "metric_date date, opps_created int, revenue_won decimal(14,2)"


def _days(n):
    return [FIRST - dt.timedelta(days=k) for k in range(1, n + 1)]


def test_a_weekly_pattern_is_continued(spark):
    # The level changed ten weeks ago, so a history of 4 or 8 weeks fits the latest trials best.
    funnel = spark.createDataFrame([(d, d.weekday() * 2 + (100 if d < FIRST - dt.timedelta(weeks=40) else 0), None) for d in _days(400)], SCHEMA)
    rows = weekday_forecast(funnel, FIRST, 30, ["opps_created"]).collect()
    assert sorted((r.metric_date, r.forecast, r.expected_error) for r in rows) == [
        (FIRST + dt.timedelta(days=k), 2.0 * (FIRST + dt.timedelta(days=k)).weekday(), 0.0) for k in range(30)]
    short = weekday_forecast(funnel.where(funnel.metric_date >= FIRST - dt.timedelta(days=10)), FIRST, 7, ["opps_created"]).collect()
    assert len(short) == 7 and all(r.expected_error is None and r.weeks_used == 4 for r in short)
    assert weekday_forecast(funnel.limit(0), FIRST).count() == 0


def test_forecast_of_held_out_days(spark, data_dir):
    root, end = os.path.join(data_dir, "sf0.1"), jobs.WINDOW_END - dt.timedelta(days=30)
    truth = {r.metric_date: r.opps_created for r in jobs.exec_funnel_daily(spark, root).collect()}
    rows = [r for r in jobs.daily_revenue_forecast(spark, root, end=end).collect() if r.measure == "opps_created"]
    assert len(rows) == 30 and min(r.metric_date for r in rows) == end + dt.timedelta(days=1)
    error = sum(abs(r.forecast - truth[r.metric_date]) for r in rows)
    last_day = sum(abs(truth[end] - truth[r.metric_date]) for r in rows)
    assert error < last_day
