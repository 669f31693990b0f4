"""Declared metric tables: conform gives declared columns, types and defaults."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from revpulse.plans.tables import METRIC_TABLES, conform, create_if_absent, path_exists, read_metric_table


def test_conform_orders_casts_and_fills_defaults(spark):
    df = spark.createDataFrame([(7, dt.date(2025, 3, 10), 3, "extra")],
                               "rep_id long, metric_date date, touches long, junk string")
    out = conform(df, "rep_efficiency_daily")
    assert out.columns == [n for n, _ in METRIC_TABLES["rep_efficiency_daily"].columns]
    assert out.schema.simpleString() == METRIC_TABLES["rep_efficiency_daily"].schema.simpleString()
    row = out.first()
    assert (row.touches, row.leads_created, row.opps_created) == (3, 0, 0)
    assert row.pipeline_created == Decimal("0.00") and row.touches_per_opp is None


def test_conform_refuses_overflow(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 10), 2 ** 40)], "metric_date date, leads_created long")
    with pytest.raises(Exception):
        conform(df, "exec_funnel_daily").collect()


def test_create_if_absent_makes_an_empty_table_once(spark):
    path = tempfile.mkdtemp(prefix="revpulse-test-table-") + "/daily_lead_metrics"
    assert create_if_absent(spark, "daily_lead_metrics", path) is True
    assert path_exists(spark, path) and read_metric_table(spark, "daily_lead_metrics", path).count() == 0
    assert create_if_absent(spark, "daily_lead_metrics", path) is False


def test_upsert_into_a_table_without_rows_yet(spark):
    from revpulse.plans import sinks
    path = tempfile.mkdtemp(prefix="revpulse-test-empty-") + "/lead_stage_snapshot_daily"
    create_if_absent(spark, "lead_stage_snapshot_daily", path)
    rows = spark.createDataFrame([(dt.date(2025, 3, 10), "Engaged", 1)],
                                 "metric_date date, lead_stage string, leads_in_stage int")
    sinks.upsert(rows, path, ["metric_date", "lead_stage"])
    got = read_metric_table(spark, "lead_stage_snapshot_daily", path).select(*rows.columns).collect()
    assert got == rows.collect()
