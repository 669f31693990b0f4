"""Figures that change after they were first reported, and leads followed by month."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revpulse.operators.cohorts import lead_cohort_conversion
from revpulse.operators.restatements import funnel_restatements
from revpulse.sources.crm import CRM_SCHEMAS
from tests.conftest import d, ts

M = ts("2025-01-01 00:00:00")


def _versions(spark, rows):
    return spark.createDataFrame([(v, o, ts(at), None, stage, None if a is None else Decimal(a), d(close)) for v, o, at, stage, a, close in rows],
                                 CRM_SCHEMAS["opportunity_versions"])


def test_restatements_by_hand(spark):
    leads = spark.createDataFrame([(i, None, None, None, None, None, None, M) for i in (1, 1, 2)], CRM_SCHEMAS["leads"])
    touches = [(1, "2025-03-03 10:00:00", "2025-03-03 11:00:00"), (1, "2025-03-01 23:00:00", "2025-03-05 00:00:00"),  # an earlier touch, logged late
               (2, "2025-03-01 08:00:00", "2025-03-01 23:59:59"), (2, None, "2025-03-01 08:00:00"), (9, "2025-03-01 08:00:00", "2025-03-01 09:00:00")]
    activities = spark.createDataFrame([(i, lead, None, ts(at), None, None, ts(logged)) for i, (lead, at, logged) in enumerate(touches)],
                                       CRM_SCHEMAS["activities"])
    versions = _versions(spark, [
        (1, 1, "2025-02-01 00:00:00", "Open", 10, "2025-03-02"), (3, 1, "2025-03-02 12:00:00", "Open", 9, "2025-03-02"),
        (2, 1, "2025-03-02 12:00:00", "Won", 8, "2025-03-01"), (4, 1, "2025-03-04 00:00:00", "closed WON", None, "2025-03-02"),
        # Away for a day and back: the same figures as at first, settled only after the return.
        (5, 2, "2025-03-01 00:00:00", "Won", 5, "2025-03-04"), (6, 2, "2025-03-06 00:00:00", "Won", 5, None), (7, 2, "2025-03-07 00:00:00", "Won", 5, "2025-03-04")])
    got = {r[0].day: tuple(map(int, r[1:9])) + (r[9],) for r in funnel_restatements(leads, activities, versions, "2025-03-01", "2025-03-05").collect()}
    assert got == {
        1: (1, 2, 0, 0, 0, 0, 0, 0, d("2025-03-06")),
        2: (0, 0, 1, 1, 0, 1, 0, 0, d("2025-03-05")),
        3: (1, 0, 0, 0, 0, 0, 0, 0, d("2025-03-06")),
        4: (0, 0, 1, 1, 1, 1, 5, 5, d("2025-03-08")),
        5: (0, 0, 0, 0, 0, 0, 0, 0, d("2025-03-06")),
    }


def test_cohorts_by_hand(spark):
    created = [(1, "2025-01-31 23:59:59"), (1, "2025-01-31 23:59:59"), (2, "2025-01-01 00:00:00"), (3, "2025-01-05 00:00:00"), (4, "2025-03-01 00:00:00"), (5, None)]
    leads = spark.createDataFrame([(i, None, None, ts(at), None, None, None, M) for i, at in created], CRM_SCHEMAS["leads"])
    deals = [(1, 1), (1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (6, None)]  # deal 4 has no versions
    opportunities = spark.createDataFrame([(o, lead, None, None, None, None, None, M) for o, lead in deals], CRM_SCHEMAS["opportunities"])
    versions = _versions(spark, [(i, o, at, None, None, None) for i, (o, at) in enumerate([
        (1, "2025-03-31 23:59:59"), (1, "2025-04-02 00:00:00"), (2, "2025-04-01 00:00:00"), (3, "2025-02-01 00:00:00"), (5, "2024-12-01 00:00:00")])])
    rows = lead_cohort_conversion(leads, opportunities, versions, "2025-01-01", "2025-03-01").collect()
    january, march = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    assert sorted(map(tuple, rows)) == [
        (january, 0, 3, 0, Decimal("0.0000")), (january, 1, 3, 1, Decimal("0.3333")), (january, 2, 3, 2, Decimal("0.6667")),
        (march, 0, 1, 1, Decimal("1.0000"))]
