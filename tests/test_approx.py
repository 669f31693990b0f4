"""Approximate views stay inside their stated error against exact brute-force results."""

from __future__ import annotations

import math
import os

import duckdb

from revpulse import jobs


def _duck(sf_dir):
    con = duckdb.connect()
    for t in ("activities", "leads", "opportunities"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_estimates(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    con = _duck(sf)
    exact = dict(((d, r), n) for d, r, n in con.execute(
        "SELECT CAST(activity_ts AS DATE), rep_id, count(DISTINCT lead_id) FROM activities "
        "WHERE lead_id IS NOT NULL AND rep_id IS NOT NULL AND activity_ts >= TIMESTAMP '2025-01-01' "
        "AND activity_ts < TIMESTAMP '2026-07-01' GROUP BY 1, 2").fetchall())
    got = {(r.metric_date, r.rep_id): r.leads_estimate for r in jobs.approx_active_leads_per_rep(spark, sf).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)
    exact_day = dict(con.execute(
        "SELECT CAST(activity_ts AS DATE), count(DISTINCT lead_id) FROM activities WHERE lead_id IS NOT NULL "
        "AND activity_ts >= TIMESTAMP '2025-01-01' AND activity_ts < TIMESTAMP '2026-07-01' GROUP BY 1").fetchall())
    got_day = {r.metric_date: r.active_leads_estimate for r in jobs.approx_engaged_leads_daily(spark, sf).collect()}
    assert got_day.keys() == exact_day.keys() and all(_within(got_day[k], exact_day[k]) for k in exact_day)


def _rank_ok(value, values, q):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, min(n - 1, math.floor((q - 0.01) * n)))]
    hi = values[max(0, min(n - 1, math.ceil((q + 0.01) * n)))]
    return lo - 1e-9 <= value <= hi + 1e-9


def test_amount_quantiles_within_rank_bounds(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    con = _duck(sf)
    vals = {}
    for d, a in con.execute("SELECT close_date, CAST(amount AS DOUBLE) FROM opportunities WHERE amount IS NOT NULL "
                            "AND close_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'").fetchall():
        vals.setdefault(d, []).append(a)
    rows = jobs.deal_amount_quantiles_daily(spark, sf).collect()
    assert {r.metric_date for r in rows} == set(vals)
    for r in rows:
        assert r.deals == len(vals[r.metric_date])
        assert _rank_ok(r.p50_amount, vals[r.metric_date], 0.5) and _rank_ok(r.p90_amount, vals[r.metric_date], 0.9)


def test_latency_quantiles_within_rank_bounds(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    con = _duck(sf)
    vals = {}
    for d, v in con.execute(
            "WITH ft AS (SELECT lead_id, min(activity_ts) f FROM activities WHERE activity_ts IS NOT NULL GROUP BY 1) "
            "SELECT CAST(l.created_at AS DATE), (epoch_us(ft.f) - epoch_us(l.created_at)) / 86400000000.0 "
            "FROM leads l JOIN ft ON ft.lead_id = l.lead_id "
            "WHERE l.created_at >= TIMESTAMP '2025-01-01' AND l.created_at < TIMESTAMP '2026-07-01'").fetchall():
        vals.setdefault(d, []).append(float(v))
    rows = jobs.first_touch_latency_quantiles(spark, sf).collect()
    assert {r.metric_date for r in rows} == set(vals)
    for r in rows:
        assert r.leads_touched == len(vals[r.metric_date])
        assert _rank_ok(r.p50_days, vals[r.metric_date], 0.5) and _rank_ok(r.p90_days, vals[r.metric_date], 0.9)
