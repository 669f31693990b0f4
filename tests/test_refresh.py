"""Refresh and backfill: tables equal the metrics, reruns are stable, bad ranges write nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from revpulse.operators import funnel, reps as rep_ops
from revpulse.plans import refresh, sinks
from revpulse.plans.tables import path_exists
from revpulse.session import scratch_path
from revpulse.sources.crm import load_crm

D = dt.date


@pytest.fixture(scope="module")
def crm(spark, data_dir):
    return load_crm(spark, os.path.join(data_dir, "sf0.01"))


def _table(spark, root, name):
    return sorted(sinks.read_table(spark, refresh.table_path(root, name)).collect())


def test_backfill_writes_the_metrics_and_logs_each_day(spark, crm):
    root = scratch_path(spark, "test-backfill")
    start, end = D(2025, 6, 1), D(2025, 6, 10)
    log = refresh.backfill_date_range(crm, root, start, end).collect()
    assert sorted(r.metric_date for r in log) == [start + dt.timedelta(days=i) for i in range(10)]
    fun = funnel.exec_funnel_daily(crm.leads, crm.activities, crm.opportunities, start, end)
    got = sinks.read_table(spark, refresh.table_path(root, "exec_funnel_daily")).select(*fun.columns)
    assert sorted(got.collect()) == sorted(fun.collect())
    eff = rep_ops.rep_efficiency_daily(crm.reps, crm.leads, crm.activities, crm.opportunities, start, end)
    per_day = {r.metric_date: r["count"] for r in eff.groupBy("metric_date").count().collect()}
    for r in log:
        assert set(r.rows_written) == set(refresh.DAILY_TABLES)
        assert r.rows_written["exec_funnel_daily"] == 1
        assert r.rows_written["rep_efficiency_daily"] == per_day[r.metric_date]
    before = {t: _table(spark, root, t) for t in refresh.DAILY_TABLES}
    refresh.run_daily_metrics(crm, root, today=D(2025, 6, 6))
    after = {t: _table(spark, root, t) for t in refresh.DAILY_TABLES}
    assert before == after
    assert spark.read.parquet(refresh.table_path(root, refresh.RUN_LOG)).count() == 11


def test_bad_ranges_write_nothing(spark, crm):
    root = scratch_path(spark, "test-bad-range")
    with pytest.raises(ValueError):
        refresh.backfill_date_range(crm, root, D(2025, 6, 2), D(2025, 6, 1))
    with pytest.raises(ValueError):
        refresh.backfill_last_n_days(crm, root, 0, D(2025, 6, 1))
    assert not path_exists(spark, root)
    assert refresh.last_n_days(30, D(2026, 7, 1)) == (D(2026, 6, 1), D(2026, 6, 30))


def test_run_log_freshness_shows_unrefreshed_days(spark, crm):
    root = scratch_path(spark, "test-freshness")
    refresh.backfill_date_range(crm, root, D(2025, 6, 3), D(2025, 6, 4), tables=["exec_funnel_daily"])
    rows = {r.metric_date: r for r in refresh.run_log_freshness(spark, root, D(2025, 6, 1), D(2025, 6, 5)).collect()}
    assert [d for d, r in sorted(rows.items()) if r.is_fresh] == [D(2025, 6, 3), D(2025, 6, 4)]
    assert rows[D(2025, 6, 1)].runs == 0 and rows[D(2025, 6, 1)].last_success_at is None


def test_repeated_or_null_rep_id_refuses_the_refresh(spark, golden):
    from revpulse.plans.sinks import KeyViolationError, key_violations
    from tests.conftest import golden_crm
    for extra in ([(1, "Rep A again")], [(None, "No id")]):
        crm = golden_crm(spark, extra_reps=extra)
        assert key_violations(crm.reps, ["rep_id"]).count() == 1
        root = scratch_path(spark, "test-refuse")
        with pytest.raises(KeyViolationError):
            refresh.backfill_date_range(crm, root, D(2025, 3, 10), D(2025, 3, 11))
        assert not path_exists(spark, root)
