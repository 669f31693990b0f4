"""Shared Spark session and a small hand-built CRM mirror with awkward rows.

The golden rows are invented for the tests: they pin day boundaries, NULL references,
orphans, mixed-case stage names and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from revpulse.sources.crm import CRM_SCHEMAS, Crm


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").appName("revpulse-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def d(text):
    return dt.date.fromisoformat(text) if text else None


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, CRM_SCHEMAS[name])


def golden_crm(spark, extra_leads=(), extra_reps=()) -> Crm:
    reps = [(1, "Rep A"), (2, "Rep B"), (3, "Rep C"), (4, "Rep D"), *extra_reps]
    leads = [
        (101, 1, None, ts("2025-03-10 00:00:00"), "New", "Web", None, ts("2025-03-10 00:00:00")),
        (102, 1, None, ts("2025-03-10 12:00:00"), "Qualified", None, None, ts("2025-03-10 00:00:00")),
        (103, 2, None, ts("2025-03-10 23:59:59.999999"), None, "Web", None, ts("2025-03-10 00:00:00")),
        (104, 2, None, ts("2025-03-08 00:00:00"), "Qualified", "Referral", None, ts("2025-03-10 00:00:00")),
        (105, None, None, ts("2025-03-10 18:00:00"), "New", "Referral", None, ts("2025-03-10 00:00:00")),
        (106, 99, None, ts("2025-03-11 00:00:00"), "Disqualified", "Web", None, ts("2025-03-10 00:00:00")),
        (107, 1, None, None, "New", "Web", None, ts("2025-03-10 00:00:00")),
        *extra_leads,
    ]
    activities = [
        (1, 101, 1, ts("2025-03-10 06:00:00"), "call", None, ts("2025-03-10 06:00:00")),
        (2, 101, 2, ts("2025-03-10 09:00:00"), "email", None, ts("2025-03-10 09:00:00")),
        (3, 102, 1, ts("2025-03-12 00:00:00"), "meeting", None, ts("2025-03-12 00:00:00")),
        (4, 104, 2, ts("2025-03-10 12:00:00"), "call", None, ts("2025-03-10 12:00:00")),
        (5, 104, None, ts("2025-03-10 13:00:00"), "email", None, ts("2025-03-10 13:00:00")),
        (6, 105, 1, ts("2025-03-09 18:00:00"), "call", None, ts("2025-03-09 18:00:00")),
        (7, 106, 2, None, "call", None, ts("2025-03-11 00:00:00")),
        (8, 107, 1, ts("2025-03-09 08:00:00"), "email", None, ts("2025-03-09 08:00:00")),
        (9, 999, 4, ts("2025-03-10 10:00:00"), "note", None, ts("2025-03-10 10:00:00")),
    ]
    m = ts("2025-03-10 00:00:00")
    opps = [
        (201, 101, None, Decimal("1000.00"), d("2025-03-10"), "", "Closed Won", m),
        (202, 104, None, Decimal("500.50"), d("2025-03-10"), "", "closed LOST", m),
        (203, 104, None, None, d("2025-03-10"), "", "WON", m),
        (204, 105, None, Decimal("200.00"), d("2025-03-10"), "", "Won then lost", m),
        (205, None, None, Decimal("50.00"), d("2025-03-10"), "", None, m),
        (206, 103, None, Decimal("75.00"), d("2025-03-12"), "", "Negotiation", m),
        (207, 107, None, Decimal("10.00"), d("2025-03-10"), "", "Unwon", m),
        (208, 101, None, Decimal("999.00"), None, "", "Closed Won", m),
    ]
    inter = [(1, 101, m, "chat"), (2, 101, m, "chat"), (3, 104, m, "chat"), (4, 999, m, "chat"),
             (None, 102, m, "chat")]
    return Crm(spark, None, {
        "reps": _frame(spark, "reps", reps),
        "leads": _frame(spark, "leads", leads),
        "activities": _frame(spark, "activities", activities),
        "opportunities": _frame(spark, "opportunities", opps),
        "interactions": _frame(spark, "interactions", inter),
    })


@pytest.fixture(scope="session")
def golden(spark):
    return golden_crm(spark)
