"""Lead propensity: moments worked out by hand, and scores judged by what happened afterwards."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from revpulse import jobs
from revpulse.operators.propensity import first_opportunity_days, lead_conversion_propensity, lead_moments
from revpulse.sources.crm import CRM_SCHEMAS, load_crm

AS_OF = dt.date(2025, 3, 31)


def at(month, day, hour=9):
    return dt.datetime(2025, month, day, hour)


@pytest.fixture(scope="module")
def sources(spark):
    """Invented rows: lead 1 converts on its sixth day, 2 never, 3 after the last day; 4 has no creation time."""
    rows = {
        "leads": [(1, 7, None, at(3, 1), "Qualified", " web", None, at(3, 9)), (1, 7, None, at(3, 1), "Qualified", " web", None, at(3, 9)),
                  (2, None, None, at(3, 1), None, None, None, at(3, 1)), (3, 7, None, at(3, 30), "New", "Web", None, at(3, 30)),
                  (4, 7, None, None, "DISQUALIFIED ", "Web", None, at(5, 1)), (5, 7, None, at(4, 1), "New", "Web", None, at(4, 1))],
        # The second activity was logged late; the last two rows are copies.
        "activities": [(1, 1, 7, at(3, 1), "call", None, at(3, 1)), (2, 1, 7, at(3, 2), "call", None, at(3, 5)), (3, 2, 7, None, "call", None, at(3, 3)),
                       (4, 2, 7, at(3, 20), "call", None, at(3, 20)), (4, 2, 7, at(3, 20), "call", None, at(3, 20))],
        "interactions": [(1, 1, at(3, 4), "chat"), (2, 1, at(3, 4), "chat"), (3, None, at(3, 4), "chat")],
        "opportunities": [(10, 1, None, None, None, None, "Closed Won", at(3, 20)), (11, 3, None, None, None, None, None, at(4, 2)), (12, None, None, None, None, None, None, at(3, 2))],
        "opportunity_versions": [(1, 10, at(3, 9), 7, None, None, None), (2, 10, at(3, 6), 7, None, None, None)],
    }
    return [spark.createDataFrame(rows[name], CRM_SCHEMAS[name]) for name in ("leads", "activities", "interactions", "opportunities", "opportunity_versions")]


def test_moments_hold_only_what_was_known(sources):
    rows = lead_moments(*sources, AS_OF, 10).collect()
    assert sorted((r.lead_id, r.age_days, r.activities, r.interactions, r.converts) for r in rows if r.converts is not None) == [
        (1, 0, 1, 0, True), (1, 3, 1, 2, True), (2, 0, 0, 0, False), (2, 3, 1, 0, False), (2, 7, 1, 0, False), (2, 14, 1, 0, False)]
    assert sorted((r.lead_id, r.age_days, r.activities, r.lead_source) for r in rows if r.converts is None) == [
        (2, 30, 2, "Unknown"), (3, 1, 0, "Web"), (4, 0, 0, "Web")]


def test_open_leads_are_scored(spark, sources):
    rows = {r.lead_id: r.score for r in lead_conversion_propensity(*sources, AS_OF, 10).collect()}
    assert rows.keys() == {2, 3} and all(0 < s < 1 for s in rows.values())
    assert rows[3] > rows[2]
    none_earlier = lead_conversion_propensity(*sources, AS_OF, 365).collect()
    assert {(r.lead_id, r.score) for r in none_earlier} == {(2, None), (3, None)}
    assert lead_conversion_propensity(*[s.limit(0) for s in sources], AS_OF).count() == 0


def test_scores_foretell_later_opportunities(spark, data_dir):
    """Scored as of a past day, leads that then got an opportunity rank above the others."""
    root, as_of, horizon = os.path.join(data_dir, "sf0.1"), dt.date(2026, 3, 31), 90
    crm = load_crm(spark, root)
    # Today's status would tell how a lead ended.
    leads = crm.leads.withColumn("status", crm.leads.status.substr(0, 0))
    scored = lead_conversion_propensity(leads, crm.activities, crm.interactions, crm.opportunities, crm.opportunity_versions, as_of, horizon)
    later = {r.lead_id: r.converted_on for r in first_opportunity_days(crm.opportunities, crm.opportunity_versions).collect()}
    ranked = sorted((r.score, r.lead_id in later and later[r.lead_id] <= as_of + dt.timedelta(days=horizon)) for r in scored.collect())
    hits = [k for k, (_, converted) in enumerate(ranked) if converted]
    misses = len(ranked) - len(hits)
    area = (sum(hits) - len(hits) * (len(hits) - 1) / 2) / (len(hits) * misses)
    expected = sum(score for score, _ in ranked)
    print(f"area under the curve {area:.3f}, expected {expected:.0f}, seen {len(hits)} of {len(ranked)}")
    assert area > 0.8
    assert 0.5 < expected / len(hits) < 2


def test_job_scores_every_open_lead_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = jobs.lead_conversion_propensity(spark, root).collect()
    assert len(rows) == len({r.lead_id for r in rows}) > 0
    assert all(0 <= r.score <= 1 for r in rows)
