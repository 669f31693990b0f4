"""Lead and opportunity histories, channel credit and funnel alerts on small built rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from revpulse import jobs
from revpulse.operators.alerts import funnel_day_alerts
from revpulse.operators.channels import channel_revenue_credit
from revpulse.sources.crm import CRM_SCHEMAS, load_crm
from revpulse.sources.exports import judged_lines
from revpulse.sources.versions import lead_version_history
from tests.conftest import d, ts

D = dt.date


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=str)


def test_lead_versions_by_hand(spark):
    lead = (1, 7, None, None, "New", "Web", "Acme", ts("2025-03-02 00:00:00"))
    leads = spark.createDataFrame([lead, lead, (2, None, None, None, None, None, None, ts("2025-03-01 00:00:00"))], CRM_SCHEMAS["leads"])
    lines = [  # export lines made up for the test
        (1, {"Id": 1, "SystemModstamp": "2025-03-01T05:00:00Z", "Status": "Early"}),  # before the mirror row: no owner known
        (2, {"Id": 1, "SystemModstamp": "2025-03-02T00:00:00Z", "Status": "Working"}),  # same date as the mirror row: wins
        (3, {"Id": 1, "SystemModstamp": "2025-03-02T09:00:00Z", "OwnerId": "7a", "Company": "Acme"}),  # changes nothing
        (4, {"Id": 1, "SystemModstamp": "2025-03-05T09:00:00+02:00", "OwnerId": None}),
        (6, {"Id": 1, "SystemModstamp": "2025-03-06T09:00:00Z", "LeadSource": " web"}),
        (5, {"Id": 1, "SystemModstamp": "2025-03-06T09:00:00Z", "OwnerId": 8, "LeadSource": "x"}),  # same date, smaller record_id
        (7, {"Id": 1, "SystemModstamp": "2025-03-07T09:00:00Z", "IsDeleted": True}),
        (8, {"Id": 1, "SystemModstamp": "never"}),
        (9, {"Id": 3, "SystemModstamp": "2025-03-07T09:00:00Z"}),
    ]
    records = spark.createDataFrame([(i, "lead ", ts("2025-03-08 00:00:00"), json.dumps(p)) for i, p in lines], CRM_SCHEMAS["crm_export_records"])
    a, b, c, e, f = (ts(t) for t in ("2025-03-01 05:00:00", "2025-03-02 00:00:00", "2025-03-05 07:00:00", "2025-03-06 09:00:00", "2025-03-07 09:00:00"))
    assert _rows(lead_version_history(leads, records)) == sorted([
        (1, a, b, None, "Early", None, None, False),
        (1, b, c, 7, "Working", "Web", "Acme", False),
        (1, c, e, None, "Working", "Web", "Acme", False),
        (1, e, f, 8, "Working", " web", "Acme", False),
        (1, f, None, 8, "Working", " web", "Acme", True),
        (2, ts("2025-03-01 00:00:00"), None, None, None, None, None, False),
        (3, f, None, None, None, None, None, False),
    ], key=str)


def test_lead_versions_of_a_whole_mirror(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        crm = load_crm(spark, os.path.join(data_dir, folder))
        versions = defaultdict(dict)
        for r in crm.leads.collect():
            versions[r.lead_id][r.modified_at, 0, 0] = ({"rep_id": r.rep_id, "status": r.status, "lead_source": r.lead_source, "company": r.company}, False)
        names = {"rep_id": "OwnerId", "status": "Status", "lead_source": "LeadSource", "company": "Company"}
        for r in judged_lines(crm.export_records).where("reason IS NULL AND object = 'Lead'").collect():
            said = {c: r.j[n] for c, n in names.items() if r.j[n] is not None or n in r.cleared}
            versions[r.j.Id][r.modstamp, 1, r.record_id] = (said, bool(r.j.IsDeleted))
        want = []
        for lead, of_lead in versions.items():
            now, states = dict.fromkeys(names), {}
            for (at, *_), (said, deleted) in sorted(of_lead.items()):
                now = now | said
                states[at] = (*now.values(), deleted)
            kept = [(at, s) for k, (at, s) in enumerate(states.items()) if not k or s != list(states.values())[k - 1]]
            want += [(lead, at, kept[k + 1][0] if k + 1 < len(kept) else None, *s) for k, (at, s) in enumerate(kept)]
        assert _rows(jobs.lead_version_history(spark, os.path.join(data_dir, folder))) == sorted(want, key=str)


def _deals(spark):
    rows = [
        (1, 1, "2025-04-30 10:00:00", 7, "Proposal", 100, "2025-06-01"), (1, 1, "2025-04-30 10:00:00", 7, "Proposal", 100, "2025-06-01"),
        (2, 1, "2025-05-02 10:00:00", 8, "Closed Won", 120, "2025-05-02"), (3, 1, "2025-05-02 10:00:00", 9, "Negotiation", 90, "2025-09-01"),
        (4, 1, "2025-08-04 10:00:00", 7, "won", None, "2025-08-04"),
        (5, 2, "2025-01-10 10:00:00", None, None, 50, "2025-04-20"), (6, 2, "2025-04-03 00:00:00", 7, "Lost, won back", 60, None),
        (7, 3, "2025-01-10 10:00:00", 7, "New", None, "2025-05-20"), (8, 4, "2025-03-31 23:59:59", 7, "New", 5, "2025-05-20"),
        (9, 4, "2025-06-30 23:59:59", 7, "New", 6, "2025-07-01"),
    ]
    return spark.createDataFrame([(v, o, ts(at), rep, stage, None if amount is None else Decimal(amount), d(close))
                                  for v, o, at, rep, stage, amount, close in rows], CRM_SCHEMAS["opportunity_versions"])


def test_channel_credit_by_hand(spark):
    m = ts("2025-01-01 00:00:00")
    deals = [(1, 1, 90, "2025-03-02"), (1, 1, 90, "2025-03-02"), (2, 1, 40, "2025-03-09"), (3, 2, 7, "2025-03-01"), (4, None, 5, "2025-03-01"), (5, 3, None, "2025-03-01")]
    opportunities = spark.createDataFrame([(i, lead, None, None if a is None else Decimal(a), d(day), "", "Closed WON", m) for i, lead, a, day in deals]
                                          + [(6, 1, None, Decimal(9), None, "", "Won", m), (7, 1, None, Decimal(9), d("2025-03-09"), "", "Open", m)],
                                          CRM_SCHEMAS["opportunities"])
    touches = [(1, "2025-03-01 08:00:00", "Chat "), (1, "2025-03-02 23:59:59", "chat"), (1, "2025-03-02 09:00:00", None), (1, "2025-03-05 09:00:00", " "),
               (2, "2025-03-02 00:00:00", "chat"), (3, "2025-02-01 00:00:00", "email"), (None, "2025-02-01 00:00:00", "email")]
    interactions = spark.createDataFrame([(i, lead, ts(at), c) for i, (lead, at, c) in enumerate(touches)], CRM_SCHEMAS["interactions"])
    got = {r[0]: r[1:] for r in _rows(channel_revenue_credit(opportunities, interactions))}
    assert got == {"chat": (3, 6, 140.0), "unknown": (3, 4, 80.0), "none": (2, 0, 12.0), "email": (1, 1, 0.0)}


def test_alerts_by_hand(spark):
    days = [D(2025, 1, 1) + dt.timedelta(days=7 * k) for k in range(10)]
    values = [4, 4, 4, 4, 4, 4, 4, 4, 8, 10]  # 8 is twice the mean and no alert; 10 exceeds twice 4.5
    rows = [(day, v, 0 if k < 9 else 1, 2 if k < 8 else 1 if k == 8 else 0, Decimal(-1)) for k, (day, v) in enumerate(zip(days, values))]
    funnel = spark.createDataFrame(rows, "metric_date date, leads_created int, leads_engaged int, opps_created int, pipeline_created decimal(14,2)")
    assert _rows(funnel_day_alerts(funnel)) == sorted([
        (days[9], "leads_created", Decimal(10), Decimal("4.5"), "high"), (days[9], "leads_engaged", Decimal(1), Decimal(0), "high"),
        (days[9], "opps_created", Decimal(0), Decimal("1.875"), "low")], key=str)


def test_alerts_of_a_whole_mirror(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    funnel = {r.metric_date: r for r in jobs.exec_funnel_daily(spark, root).collect()}
    want = set()
    for day, row in funnel.items():
        before = [funnel.get(day - dt.timedelta(weeks=w)) for w in range(1, 9)]
        for m in ("leads_created", "leads_engaged", "opps_created", "pipeline_created"):
            if all(before) and (total := sum(Decimal(b[m]) for b in before)) >= 0:
                if 16 * row[m] < total or 4 * row[m] > total:
                    want.add((day, m, "low" if 16 * row[m] < total else "high"))
    assert {(r.metric_date, r.measure, r.direction) for r in jobs.funnel_day_alerts(spark, root).collect()} == want and want
