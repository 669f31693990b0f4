"""Nightly loads: metrics afterwards equal a full recompute, and kept first touches stay right."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from revpulse.operators.leads import first_touch_times
from revpulse.plans import refresh, sinks
from revpulse.plans.first_touches import FirstTouches
from revpulse.plans.nightly import nightly_refresh
from revpulse.plans.tables import METRIC_TABLES, conform
from revpulse.session import scratch_path
from revpulse.sources.crm import CRM_SCHEMAS, load_crm
from tests.conftest import golden_crm, ts

D = dt.date


def _tables(spark, root):
    return {t: sorted(map(str, sinks.read_table(spark, refresh.table_path(root, t)).select(*METRIC_TABLES[t].schema.names).collect()))
            for t in refresh.DAILY_TABLES}


def _recomputed(crm, start, end):
    return {t: sorted(map(str, conform(build(crm, start, end), t).collect())) for t, build in refresh.DAILY_TABLES.items()}


def _line(i, kind, **fields):
    """An export line made up for these tests."""
    payload = json.dumps({"SystemModstamp": f"2025-03-20T00:00:{i:02d}Z", **fields})
    return (i, kind, ts("2025-03-20 01:00:00"), payload)


CHANGES = [
    [_line(1, "Lead", Id=101, OwnerId=2),  # a new owner takes over the lead's opportunities
     _line(2, "Lead", Id=104, CreatedDate="2025-03-09T10:00:00Z"), _line(3, "Lead", Id=105, IsDeleted=True)],
    [_line(4, "Lead", Id=999, OwnerId=4, CreatedDate="2025-03-11T10:00:00Z", LeadSource="Fair")],  # had activity before
    [_line(5, "Task", Id=1, ActivityDate="2025-03-13T06:00:00Z"),  # the lead's first touch moves
     _line(6, "Task", Id=5, IsDeleted=True), _line(7, "Task", Id=50, WhoId=103, OwnerId=3, ActivityDate="2025-03-08T06:00:00Z", Type="call")],
    [_line(8, "Opportunity", Id=201, CloseDate="2025-03-12"), _line(9, "Opportunity", Id=209, LeadId=102, Amount=5, CloseDate="2025-03-08")],
    [_line(10, "Lead", Id=102, Company="New name"), _line(11, "Task", Id="x")],  # changes no metric
]


def test_each_kind_of_change_reaches_its_days(spark):
    crm, (start, end) = golden_crm(spark), (D(2025, 3, 7), D(2025, 3, 14))
    metrics = scratch_path(spark, "test-nightly")
    refresh.backfill_date_range(crm, metrics, start, end)
    for lines in CHANGES:
        records = spark.createDataFrame(lines, CRM_SCHEMAS["crm_export_records"])
        logged = spark.read.parquet(refresh.table_path(metrics, refresh.RUN_LOG)).count()
        crm = nightly_refresh(crm, scratch_path(spark, "test-mirror"), metrics, start, end, records)
        assert _tables(spark, metrics) == _recomputed(crm, start, end), lines
    assert spark.read.parquet(refresh.table_path(metrics, refresh.RUN_LOG)).count() == logged  # the last lines refresh no day


def test_nightly_load_of_a_whole_mirror(spark, data_dir):
    crm, (start, end) = load_crm(spark, os.path.join(data_dir, "sf0.01")), (D(2026, 5, 1), D(2026, 6, 30))
    metrics = scratch_path(spark, "test-nightly")
    refresh.backfill_date_range(crm, metrics, start, end)
    after = nightly_refresh(crm, scratch_path(spark, "test-mirror"), metrics, start, end)
    got = _tables(spark, metrics)
    assert got == _recomputed(after, start, end)
    logged = spark.read.parquet(refresh.table_path(metrics, refresh.RUN_LOG)).count()
    nightly_refresh(after, scratch_path(spark, "test-mirror"), metrics, start, end)
    assert _tables(spark, metrics) == got
    assert spark.read.parquet(refresh.table_path(metrics, refresh.RUN_LOG)).count() == logged


def test_first_touches_take_in_new_activities_only(spark, monkeypatch):
    schema = CRM_SCHEMAS["activities"]
    rows = [(i, lead, 1, ts(at), "call", None, ts(logged)) for i, lead, at, logged in (
        (1, 1, "2025-01-02 09:00:00", "2025-01-02 10:00:00"), (2, 2, "2025-01-03 09:00:00", "2025-01-03 10:00:00"),
        (3, None, "2025-01-03 09:00:00", "2025-01-03 10:00:00"))]
    late = [(4, 1, 1, ts("2025-01-01 09:00:00"), "call", None, ts("2025-01-04 10:00:00")),
            (5, 3, 1, None, "call", None, ts("2025-01-04 11:00:00"))]
    store = FirstTouches(spark, scratch_path(spark, "test-touches"))
    full = []
    append = FirstTouches._append

    def watched(self, touches, loads, whole, upto, n_rows):
        full.append(whole)
        append(self, touches, loads, whole, upto, n_rows)

    monkeypatch.setattr(FirstTouches, "_append", watched)
    steps = [(rows, [True]), (rows, [True]), (rows + late, [True, False]),  # a late touch moves lead 1
             (rows[1:] + late, [True, False, True]), ([], [True, False, True, True])]
    for activities, loads in steps:
        frame = spark.createDataFrame(activities, schema)
        assert sorted(store.up_to_date(frame).collect()) == sorted(first_touch_times(frame).collect())
        assert full == loads


def test_a_refresh_outlives_an_earlier_interrupted_write(spark, monkeypatch):
    keys, schema = ["metric_date", "rep_id"], "metric_date date, rep_id int, n int"
    path, day, other = scratch_path(spark, "test-order"), D(2025, 1, 1), D(2025, 1, 2)
    sinks.upsert(spark.createDataFrame([(day, 1, 1)], schema), path, keys)
    write = sinks._write_partitions
    monkeypatch.setattr(sinks, "_write_partitions", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    try:
        sinks.upsert(spark.createDataFrame([(day, 1, 2)], schema), path, keys)
    except RuntimeError:
        pass
    monkeypatch.setattr(sinks, "_write_partitions", write)
    sinks.replace_days(spark.createDataFrame([(day, 1, 3)], schema), path, [day], keys)
    sinks.upsert(spark.createDataFrame([(other, 1, 9)], schema), path, keys)
    rows = sinks.read_table(spark, path).where(F.col("metric_date") == F.lit(day)).select("rep_id", "n").collect()
    assert [tuple(r) for r in rows] == [(1, 3)]
