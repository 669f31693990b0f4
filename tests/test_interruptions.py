"""Writes that stop part way, and runs that follow the calendar."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revpulse import jobs
from revpulse.plans import refresh, sinks
from revpulse.session import scratch_path
from revpulse.sources.crm import load_crm
from revpulse.sources.exports import judged_lines
from revpulse.streaming import feeds

D = dt.date


def test_an_interrupted_keyed_write_loses_no_rows(spark, monkeypatch):
    schema = "metric_date date, rep_id int, n int"
    path, day = scratch_path(spark, "test-upsert"), D(2025, 1, 1)
    sinks.upsert(spark.createDataFrame([(day, 1, 1), (day, 2, 1)], schema), path, ["metric_date", "rep_id"])
    write = sinks._write_partitions

    def stop_after_removal(df, to, column=sinks.DATE_COL):
        sinks._clear_days(spark, to, df, [day])
        raise RuntimeError("stopped")

    new = spark.createDataFrame([(day, 1, 3)], schema)
    monkeypatch.setattr(sinks, "_write_partitions", stop_after_removal)
    with pytest.raises(RuntimeError, match="stopped"):
        sinks.upsert(new, path, ["metric_date", "rep_id"])
    monkeypatch.setattr(sinks, "_write_partitions", write)
    for _ in range(2):
        sinks.upsert(new, path, ["metric_date", "rep_id"])
        assert sorted((r.rep_id, r.n) for r in sinks.read_table(spark, path).collect()) == [(1, 3), (2, 1)]


@pytest.fixture(scope="module")
def crm(spark, data_dir):
    return load_crm(spark, os.path.join(data_dir, "sf0.01"))


def test_resume_recomputes_days_that_other_runs_logged(spark, crm):
    start, end = D(2025, 6, 1), D(2025, 6, 4)
    root, whole = scratch_path(spark, "test-resume"), scratch_path(spark, "test-whole")
    refresh.refresh_days(crm, root, [start, end])
    path = refresh.table_path(root, "exec_funnel_daily")
    stale = sinks.read_table(spark, path).withColumn("leads_created", F.lit(-1))
    sinks.upsert(stale, path, ["metric_date"])
    refresh.start_backfill(spark, root, start, end)
    refresh.resume_backfill(crm, root, start, end)
    refresh.backfill_date_range(crm, whole, start, end)
    for table in refresh.DAILY_TABLES:
        got, want = (sorted(map(str, sinks.read_table(spark, refresh.table_path(r, table)).collect())) for r in (root, whole))
        assert got == want, table


def test_declared_tables_hold_their_metrics(spark, data_dir):
    source, out = os.path.join(data_dir, "sf0.01"), scratch_path(spark, "test-declared")
    start, end = D(2025, 6, 1), D(2025, 6, 5)
    log = jobs.refresh_declared_tables(spark, source, out, start, end).collect()
    assert len(log) == 5
    for table in refresh.DECLARED_TABLES:
        want = getattr(jobs, table)(spark, source, start, end)
        got = sinks.read_table(spark, f"{out}/{table}").select(*want.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_daily_run_takes_yesterday(spark, crm, monkeypatch):
    class Clock(dt.date):
        @classmethod
        def today(cls):
            return dt.date(2025, 6, 6)

    monkeypatch.setattr(refresh.dt, "date", Clock)
    assert refresh.last_n_days(2) == (D(2025, 6, 4), D(2025, 6, 5))


def test_text_after_a_json_object_is_no_object(spark):
    # Made-up export lines; all but the first two carry something after the object.
    good = '{"Id":1,"SystemModstamp":"2025-01-01T00:00:00Z"}'
    lines = [good, f" {good} \n"] + [good + rest for rest in (' {"Id":2}', " junk}", "] }", ',{"Id":2}', ',"w":{}', "}")]
    rows = [(i, "Lead", dt.datetime(2025, 1, 1), p) for i, p in enumerate(lines)]
    frame = spark.createDataFrame(rows, "record_id long, object_type string, exported_at timestamp_ntz, payload string")
    reasons = {r.record_id: r.reason for r in judged_lines(frame).select("record_id", "reason").collect()}
    assert reasons == {i: None if i < 2 else "bad_json" for i in range(len(lines))}


def test_csv_keeps_empty_text_apart_from_null(spark):
    path = scratch_path(spark, "test-csv")
    rows = [(1, ""), (2, None), (3, "a")]
    sinks.export_csv(spark.createDataFrame(rows, "id int, name string"), path)
    assert sorted(tuple(r) for r in sinks.read_csv(spark, path, "id int, name string").collect()) == rows


def test_lead_interaction_counts_by_hand(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    c = load_crm(spark, source)
    # Interactions without an id are not counted.
    touches = Counter(r.lead_id for r in c.interactions.where("interaction_id is not null").select("lead_id").collect())
    names = {r.rep_id: r.rep_name for r in c.reps.collect()}
    # A lead that was loaded twice joins its interactions twice.
    copies = Counter((r.lead_id, r.created_at, names.get(r.rep_id)) for r in c.leads.collect())
    want = {(*lead, n * touches[lead[0]]) for lead, n in copies.items()}
    for job in (jobs.lead_interaction_counts, jobs.lead_interaction_export):
        got = [tuple(r) for r in job(spark, source).collect()]
        assert set(got) == want and len(got) == len(want)


def test_an_interrupted_batch_of_engaged_leads_loses_no_lead(spark, monkeypatch):
    out, day, earlier = scratch_path(spark, "test-engaged"), D(2025, 1, 2), D(2025, 1, 1)
    leads = spark.createDataFrame([(1,), (2,), (3,)], "lead_id bigint")
    apply = feeds._engaged_writer(out, leads)

    def touches(*rows):
        return spark.createDataFrame([(i, dt.datetime.combine(d, dt.time(9))) for i, d in rows], "lead_id bigint, first_touch_at timestamp_ntz")

    apply(touches((1, day), (2, day)), 0)
    write = sinks._write_partitions

    def stop_after_removal(df, to, column=sinks.DATE_COL):
        if not to.endswith("engaged_leads"):
            return write(df, to, column)
        sinks._clear_days(spark, to, df, [day])
        raise RuntimeError("stopped")

    batch = touches((1, earlier), (3, day))
    monkeypatch.setattr(sinks, "_write_partitions", stop_after_removal)
    with pytest.raises(RuntimeError, match="stopped"):
        apply(batch, 1)
    monkeypatch.setattr(sinks, "_write_partitions", write)
    apply(batch, 1)
    assert {tuple(r) for r in feeds.leads_engaged_daily(spark, out).collect()} == {(earlier, 1), (day, 2)}
