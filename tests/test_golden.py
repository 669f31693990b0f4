"""Hand-worked expectations on the small golden mirror built in conftest."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revpulse.functions.arith import exact_ratio
from revpulse.operators import funnel, leads as lead_ops, reps as rep_ops
from tests.conftest import golden_crm, ts

D = dt.date


def _rows(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_exec_funnel_golden_days(golden):
    rows = _rows(funnel.exec_funnel_daily(golden.leads, golden.activities, golden.opportunities,
                                          "2025-03-10", "2025-03-13"), "metric_date")
    assert [r["metric_date"] for r in rows] == [D(2025, 3, 10), D(2025, 3, 11), D(2025, 3, 12), D(2025, 3, 13)]
    d10, d11, d12, d13 = rows
    assert (d10["leads_created"], d10["leads_engaged"], d10["opps_created"], d10["opps_won"], d10["opps_lost"]) == (4, 2, 6, 4, 2)
    assert d10["pipeline_created"] == Decimal("1760.50") and d10["revenue_won"] == Decimal("1210.00")
    assert d10["lead_to_opp_conv_pct"] == Decimal("1.5000")
    assert d10["avg_days_to_first_touch"] == Decimal("0.2500")
    assert d10["avg_days_lead_to_opp"] == Decimal("0.8125")
    assert d11["lead_to_opp_conv_pct"] == Decimal("0.0000") and d11["avg_days_to_first_touch"] is None
    assert d12["leads_engaged"] == 1 and d12["lead_to_opp_conv_pct"] is None
    assert d12["avg_days_lead_to_opp"] == Decimal("1.0000")
    assert d13["opps_created"] == 0 and d13["pipeline_created"] == Decimal("0.00")


def test_range_equals_union_of_days(golden):
    whole = funnel.exec_funnel_daily(golden.leads, golden.activities, golden.opportunities, "2025-03-08", "2025-03-13")
    singles = None
    for i in range(6):
        day = D(2025, 3, 8) + dt.timedelta(days=i)
        one = funnel.exec_funnel_daily(golden.leads, golden.activities, golden.opportunities, day, day)
        singles = one if singles is None else singles.unionByName(one)
    assert sorted(whole.collect()) == sorted(singles.collect())


def test_lead_stage_snapshot_counts(golden):
    rows = lead_ops.lead_stage_snapshot_daily(golden.leads, golden.activities, golden.opportunities,
                                              "2025-03-10", "2025-03-11").collect()
    got = {(r.metric_date, r.lead_stage): r.leads_in_stage for r in rows}
    for day in (D(2025, 3, 10), D(2025, 3, 11)):
        assert got[(day, "Converted to Opportunity")] == 4
        assert got[(day, "Engaged")] == 1
        assert got[(day, "Unengaged")] == 2


def test_rep_efficiency_golden(golden):
    rows = _rows(rep_ops.rep_efficiency_daily(golden.reps, golden.leads, golden.activities, golden.opportunities,
                                              "2025-03-10", "2025-03-10"), "rep_id")
    assert [(r["rep_id"], r["touches"], r["leads_created"], r["opps_created"]) for r in rows] == [
        (1, 1, 2, 2), (2, 2, 1, 2), (3, 0, 0, 0), (4, 1, 0, 0)]
    assert [r["pipeline_created"] for r in rows] == [Decimal("1010.00"), Decimal("500.50"), Decimal("0.00"), Decimal("0.00")]
    assert [r["revenue_won"] for r in rows] == [Decimal("1010.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]
    assert [r["touches_per_opp"] for r in rows] == [Decimal("0.5000"), Decimal("1.0000"), None, None]


def test_lead_interaction_counts_golden(golden):
    rows = lead_ops.lead_interaction_counts(golden.leads, golden.reps, golden.interactions).collect()
    assert [(r.lead_id, r.rep_name, r.interaction_count) for r in rows] == [
        (101, "Rep A", 2), (102, "Rep A", 0), (103, "Rep B", 0), (104, "Rep B", 1),
        (105, None, 0), (106, None, 0), (107, "Rep A", 0)]


def test_repeated_lead_row_multiplies_where_the_sql_joins(spark):
    dup = (101, 1, None, ts("2025-03-10 00:00:00"), "New", "Web", None, ts("2025-03-10 00:00:00"))
    c = golden_crm(spark, extra_leads=[dup])
    f = funnel.exec_funnel_daily(c.leads, c.activities, c.opportunities, "2025-03-10", "2025-03-10").first()
    assert (f.leads_created, f.leads_engaged, f.opps_created) == (5, 2, 6)
    assert f.avg_days_lead_to_opp == Decimal("0.6500")
    r1 = rep_ops.rep_efficiency_daily(c.reps, c.leads, c.activities, c.opportunities,
                                      "2025-03-10", "2025-03-10").where("rep_id = 1").first()
    assert (r1.opps_created, r1.revenue_won) == (3, Decimal("2010.00"))
    lic = lead_ops.lead_interaction_counts(c.leads, c.reps, c.interactions).where("lead_id = 101").first()
    assert lic.interaction_count == 4


def test_exact_ratio_rounds_half_away_from_zero_once(spark):
    df = spark.createDataFrame([(1, 20001), (1, 20000), (-1, 20000), (1, 32), (2, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d", 9, 4)).collect()]
    assert got == [Decimal("0.0000"), Decimal("0.0001"), Decimal("-0.0001"), Decimal("0.0313"), Decimal("0.6667"), None]


def test_as_of_snapshot_adds_up_to_created_leads(golden):
    snap = lead_ops.lead_stage_snapshot_as_of(golden.leads, golden.activities, golden.opportunities,
                                              "2025-03-07", "2025-03-13")
    totals = {r.metric_date: r.n for r in snap.groupBy("metric_date").agg(F.sum("leads_in_stage").alias("n")).collect()}
    created = {D(2025, 3, 7): 0, D(2025, 3, 8): 1, D(2025, 3, 9): 1, D(2025, 3, 10): 5,
               D(2025, 3, 11): 6, D(2025, 3, 12): 6, D(2025, 3, 13): 6}
    assert totals == created
    d12 = {r.lead_stage: r.leads_in_stage for r in snap.where("metric_date = '2025-03-12'").collect()}
    assert d12 == {"Unengaged": 2, "Engaged": 1, "Converted to Opportunity": 3}


def test_unassigned_buckets(golden):
    act = rep_ops.rep_daily_activity(golden.activities, golden.reps, "2025-03-10", "2025-03-10")
    un = act.where("rep_id = -1").first()
    assert un.rep_name == "Unassigned" and un.total_activities == 1
    opp = rep_ops.rep_daily_opportunities(golden.opportunities, golden.leads, golden.reps, "2025-03-10", "2025-03-10")
    un = opp.where("rep_id = -1").first()
    assert (un.opps_created, un.pipeline_created, un.opps_won) == (2, Decimal("250.00"), 1)
