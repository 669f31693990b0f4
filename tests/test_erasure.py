"""Deleted leads leave no trace in the cleaned copies."""

from __future__ import annotations

import json
import os
import re

import pytest

from revpulse.session import scratch_path
from revpulse.sources.crm import CRM_SCHEMAS, Crm, load_crm
from revpulse.sources.erasure import CLEARED, DESCRIBING, deleted_leads, erase_deleted_leads
from tests.conftest import ts

M = ts("2025-01-01 00:00:00")
TABLES = (*DESCRIBING, *CLEARED, "crm_export_records")


def _crm(spark):
    lines = [  # export lines made up for the test
        ("Lead", {"Id": 11, "SystemModstamp": "2025-03-02T00:00:00Z", "IsDeleted": True}),
        ("Lead", {"Id": 11, "SystemModstamp": "2025-03-01T00:00:00Z"}),
        ("Lead", {"Id": 12, "SystemModstamp": "2025-03-01T00:00:00Z", "IsDeleted": True}),  # restored by the next line
        ("Lead", {"Id": 12, "SystemModstamp": "2025-03-02T00:00:00Z"}),
        ("Task", {"Id": 5, "WhoId": "11", "SystemModstamp": "2025-03-02T00:00:00Z"}),
        ("Task", {"Id": 6, "WhoId": 110, "Subject": "call 11 back", "SystemModstamp": "2025-03-02T00:00:00Z"}),
        ("Task", {"Id": 7, "WhoId": 111, "Subject": "A110", "SystemModstamp": "2025-03-02T00:00:00Z"}),
        ("Opportunity", {"Id": 11, "SystemModstamp": "2025-03-02T00:00:00Z", "IsDeleted": True}),
    ]
    payloads = [(kind, json.dumps(p)) for kind, p in lines] + [("Lead", '{"Id": 11, "Comp'), ("?", ""), ("Lead", '{"Id": 12')]
    rows = {
        "leads": [(i, 1, None, M, None, None, None, M) for i in (11, 11, 12, 13)],
        "stage_history": [(1, 11, M, "New"), (2, 12, M, None)],
        "activities": [(1, 11, 1, M, "call", "private", M), (2, None, 1, M, "call", "kept", M), (3, 12, 1, M, None, "kept", M), (3, 12, 1, M, None, "kept", M)],
        "opportunities": [(11, 11, 11, None, None, None, "Won", M), (2, 13, None, None, None, None, None, M)],
        "interactions": [(11, 12, M, "chat"), (None, 11, M, None), (None, None, M, None)],
        "crm_export_records": [(i, kind, M, p) for i, (kind, p) in enumerate(payloads)],
    }
    return Crm(spark, frames={t: spark.createDataFrame(r, CRM_SCHEMAS[t]) for t, r in rows.items()})


def _rows(crm, table):
    return sorted(map(tuple, crm.table(table).collect()), key=str)


def test_erasure_by_hand(spark):
    crm, out = _crm(spark), scratch_path(spark, "test")
    counts = {r[0]: tuple(r[1:]) for r in erase_deleted_leads(crm, out).collect()}
    assert counts == {"leads": (2, 0, 2), "stage_history": (1, 0, 1), "activities": (0, 1, 4), "opportunities": (0, 1, 2),
                      "interactions": (0, 1, 3), "crm_export_records": (6, 0, 5)}
    cleaned = load_crm(spark, out)
    assert _rows(cleaned, "activities") == sorted([(1, None, 1, M, "call", None, M), *_rows(crm, "activities")[1:]], key=str)
    assert (11, None, 11, None, None, None, "Won", M) in _rows(cleaned, "opportunities")
    assert {r[0] for r in _rows(cleaned, "crm_export_records")} == {2, 3, 6, 9, 10}

    again = scratch_path(spark, "test")
    assert all(r.rows_deleted == r.rows_cleared == 0 for r in erase_deleted_leads(cleaned, again).collect())
    assert all(_rows(cleaned, t) == _rows(load_crm(spark, again), t) for t in TABLES)
    with pytest.raises(ValueError):
        erase_deleted_leads(cleaned, out + "/")


def test_erasure_of_a_whole_mirror(spark, data_dir):
    crm, out = load_crm(spark, os.path.join(data_dir, "sf0.1")), scratch_path(spark, "test")
    erased = {str(r[0]) for r in deleted_leads(crm.export_records).collect()}
    counts = {r.table_name: r for r in erase_deleted_leads(crm, out).collect()}
    cleaned = load_crm(spark, out)
    assert erased and sum(r.rows_deleted for r in counts.values()) > 0
    for table in TABLES:
        before = crm.table(table).count()
        assert counts[table].rows_left == cleaned.table(table).count() == before - counts[table].rows_deleted
        if table != "crm_export_records":
            assert cleaned.table(table).where(cleaned.table(table).lead_id.isin([int(i) for i in erased])).isEmpty()
    kept = {r.record_id for r in crm.export_records.collect() if not erased & set(re.findall("[0-9]+", r.payload))}
    assert {r.record_id for r in cleaned.export_records.collect()} == kept
