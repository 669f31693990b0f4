"""Streams over a tiny feed written in arrival order end equal to the batch operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from revpulse.operators import leads as lead_ops, reps as rep_ops
from revpulse.plans import sinks
from revpulse.sources.crm import CRM_SCHEMAS
from revpulse.streaming import feeds
from tests.conftest import ts

# Activities invented for the test, in arrival (logged_at) order: the last file carries a
# late row for an early day and an earlier touch for lead 101.
BATCHES = [
    [(1, 101, 1, "2025-03-10 06:00:00", "call", "2025-03-10 06:05:00"),
     (2, 104, 2, "2025-03-10 12:00:00", " EMAIL", "2025-03-10 12:01:00"),
     (3, 999, 77, "2025-03-10 13:00:00", "note", "2025-03-10 13:01:00")],
    [(4, 102, None, "2025-03-12 09:00:00", "meeting", "2025-03-12 09:00:00"),
     (5, 106, 2, None, "call", "2025-03-12 10:00:00"),
     (5, 106, 2, None, "call", "2025-03-12 10:00:00")],
    [(6, 101, 2, "2025-03-09 23:59:59", "Call", "2025-03-20 08:00:00"),
     (7, 104, 1, "2025-03-11 08:00:00", "meeting", "2025-03-20 08:00:00")],
]


def _feed(spark, folder, first, upto):
    for i in range(first, upto):
        rows = BATCHES[i]
        data = [(a, lead, rep, ts(at), typ, None, ts(logged)) for a, lead, rep, at, typ, logged in rows]
        spark.createDataFrame(data, CRM_SCHEMAS["activities"]).coalesce(1) \
            .write.mode("errorifexists").parquet(f"{folder}/chunk={i:04d}")


def _all_activities(spark):
    rows = [(a, lead, rep, ts(at), typ, None, ts(logged)) for b in BATCHES for a, lead, rep, at, typ, logged in b]
    return spark.createDataFrame(rows, CRM_SCHEMAS["activities"])


def test_activity_stream_restarts_and_matches_batch(spark, golden):
    base = tempfile.mkdtemp(prefix="revpulse-test-stream-")
    feed, out, ckpt = f"{base}/feed", f"{base}/out", f"{base}/ckpt"
    _feed(spark, feed, 0, 2)
    feeds.start_rep_activity_stream(spark, feed, golden.reps, out, ckpt, files_per_batch=1).awaitTermination()
    _feed(spark, feed, 2, 3)
    feeds.start_rep_activity_stream(spark, feed, golden.reps, out, ckpt, files_per_batch=1).awaitTermination()
    got = sinks.read_table(spark, out).select("metric_date", "rep_id", "rep_name", "calls", "emails",
                                              "meetings", "total_activities")
    expected = rep_ops.rep_daily_activity(_all_activities(spark), golden.reps, "2025-03-01", "2025-03-31")
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())


def test_a_renamed_rep_keeps_counting(spark, golden):
    base = tempfile.mkdtemp(prefix="revpulse-test-renamed-")
    feed, out, ckpt = f"{base}/feed", f"{base}/out", f"{base}/ckpt"
    _feed(spark, feed, 0, 1)
    feeds.start_rep_activity_stream(spark, feed, golden.reps, out, ckpt).awaitTermination()
    spark.createDataFrame([(8, 101, 1, ts("2025-03-10 07:00:00"), "call", None, ts("2025-03-21 08:00:00"))], CRM_SCHEMAS["activities"]) \
        .write.parquet(f"{feed}/chunk=0009")
    renamed = golden.reps.withColumn("rep_name", F.concat(F.lit("New "), "rep_name"))
    feeds.start_rep_activity_stream(spark, feed, renamed, out, ckpt).awaitTermination()
    got = {r.rep_id: (r.rep_name, r.calls) for r in sinks.read_table(spark, out).collect()}
    assert got[1] == ("New Rep A", 2)


def test_engagement_stream_moves_leads_to_earlier_days(spark, golden):
    base = tempfile.mkdtemp(prefix="revpulse-test-engaged-")
    feed, out, ckpt = f"{base}/feed", f"{base}/out", f"{base}/ckpt"
    _feed(spark, feed, 0, 3)
    feeds.start_lead_engagement_stream(spark, feed, golden.leads, out, ckpt, files_per_batch=1).awaitTermination()
    got = {r.metric_date: r.leads_engaged for r in feeds.leads_engaged_daily(spark, out).collect()}
    ft = lead_ops.first_touch(golden.leads, _all_activities(spark)).where(F.col("first_touch_at").isNotNull())
    expected = {r.d: r.n for r in ft.groupBy(F.to_date("first_touch_at").alias("d")).agg(F.count("*").alias("n")).collect()}
    assert got == expected
