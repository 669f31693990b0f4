"""Plan shape: scans do not grow with the range, day bounds reach the scan, no Python UDFs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from revpulse import jobs

RANGE_JOBS = ["exec_funnel_daily", "lead_stage_snapshot_daily", "rep_efficiency_daily", "daily_lead_funnel",
              "rep_daily_activity", "rep_daily_opportunities", "lead_status_snapshot", "daily_lead_metrics",
              "rep_daily_metrics", "funnel_stage_metrics", "lead_stage_snapshot_as_of"]
ALL_BATCH_JOBS = RANGE_JOBS + ["first_touch", "lead_stages", "lead_interaction_counts", "attributed_opportunities",
                               "rep_interaction_totals", "converted_without_touch", "crm_orphan_report",
                               "crm_null_profile", "crm_vocabulary_audit", "source_key_violations",
                               "approx_engaged_leads_daily", "first_touch_latency_quantiles"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", RANGE_JOBS)
def test_scan_count_does_not_grow_with_the_range(spark, sf, name):
    one = _plan(getattr(jobs, name)(spark, sf, dt.date(2025, 6, 1), dt.date(2025, 6, 1)))
    many = _plan(getattr(jobs, name)(spark, sf, dt.date(2025, 4, 1), dt.date(2025, 6, 29)))
    assert one.count("FileScan") == many.count("FileScan") > 0


def _formatted(spark, df) -> str:
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_day_bounds_reach_the_scan(spark, sf):
    plan = _formatted(spark, jobs.daily_lead_metrics(spark, sf, dt.date(2025, 6, 1), dt.date(2025, 6, 30)))
    assert "GreaterThanOrEqual(created_at,2025-06-01T00:00)" in plan
    assert "LessThan(created_at,2025-07-01T00:00)" in plan
    assert "GreaterThanOrEqual(close_date,2025-06-01)" in plan


@pytest.mark.parametrize("name", ALL_BATCH_JOBS)
def test_no_python_udfs(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert not any(marker in plan for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"))
