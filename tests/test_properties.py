"""Cross-table properties on the sf0.01 mirror and randomized exact-ratio checks."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revpulse.functions.arith import exact_ratio
from revpulse.functions.dates import ts_in_days
from revpulse.operators import funnel, leads as lead_ops, reps as rep_ops
from revpulse.sources.crm import load_crm

S, E = dt.date(2025, 1, 1), dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def crm(spark, data_dir):
    return load_crm(spark, os.path.join(data_dir, "sf0.01"))


def test_stage_counts_add_up_to_lead_rows(crm):
    snap = lead_ops.lead_stage_snapshot_daily(crm.leads, crm.activities, crm.opportunities, S, S)
    assert snap.agg(F.sum("leads_in_stage")).first()[0] == crm.leads.count()


def test_rep_efficiency_has_reps_times_days_rows(crm):
    eff = rep_ops.rep_efficiency_daily(crm.reps, crm.leads, crm.activities, crm.opportunities, S, E)
    assert eff.count() == crm.reps.count() * ((E - S).days + 1)


def test_activity_totals_equal_activities_in_range(crm):
    act = rep_ops.rep_daily_activity(crm.activities, crm.reps, S, E)
    total = act.agg(F.sum("total_activities")).first()[0]
    assert total == crm.activities.where(ts_in_days("activity_ts", S, E)).count()


def test_rep_pipeline_sums_equal_funnel(crm):
    opp = (rep_ops.rep_daily_opportunities(crm.opportunities, crm.leads, crm.reps, S, E)
           .groupBy("metric_date").agg(F.sum("opps_created").alias("o"), F.sum("opps_won").alias("w"),
                                       F.sum("pipeline_created").alias("p"), F.sum("revenue_won").alias("r")))
    fun = funnel.exec_funnel_daily(crm.leads, crm.activities, crm.opportunities, S, E)
    joined = fun.join(opp, "metric_date", "left").select(
        "metric_date", "opps_created", "opps_won", "pipeline_created", "revenue_won",
        F.coalesce("o", F.lit(0)).alias("o"), F.coalesce("w", F.lit(0)).alias("w"),
        F.coalesce("p", F.lit(0)).alias("p"), F.coalesce("r", F.lit(0)).alias("r"))
    bad = joined.where((F.col("o") != F.col("opps_created")) | (F.col("w") != F.col("opps_won"))
                       | (F.col("p") != F.col("pipeline_created")) | (F.col("r") != F.col("revenue_won")))
    assert bad.count() == 0


def test_daily_lead_metrics_agree_with_funnel(crm):
    m = funnel.daily_lead_metrics(crm.leads, crm.activities, crm.opportunities, S, E)
    f = funnel.exec_funnel_daily(crm.leads, crm.activities, crm.opportunities, S, E)
    j = m.join(f, "metric_date")
    assert j.where((F.col("new_leads") != F.col("leads_created"))
                   | (F.col("opportunities_created") != F.col("opps_created"))
                   | (F.col("deals_won") != F.col("opps_won"))).count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**12)), min_size=1, max_size=60))
def test_exact_ratio_matches_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d", 38, 4)).collect()]
    q = Decimal("0.0001")
    expected = []
    for n, d in pairs:
        v = (Decimal(abs(n)) / Decimal(d)).quantize(q, rounding=ROUND_HALF_UP)
        expected.append(-v if n < 0 else v)
    assert got == expected
