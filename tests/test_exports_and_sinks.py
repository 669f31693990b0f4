"""Raw export ingestion, CSV round trip and day-replacing sinks on small built rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revpulse.plans import sinks
from revpulse.sources.crm import CRM_SCHEMAS, Crm
from revpulse.sources.exports import ingest_crm_exports, quarantined_export_records
from revpulse.sources.quality import latest_per_key
from tests.conftest import ts

# Export lines made up for the test: updates, a delete, a re-sent copy, an older version
# and one line failing each validation check.
LINES = [
    (1, "Lead", '{"attributes":{"type":"Lead"},"Id":101,"Status":"Working","SystemModstamp":"2025-03-11T10:00:00.000Z","IsDeleted":false}'),
    (2, "Lead", '{"attributes":{"type":"Lead"},"Id":101,"Status":"Nurture","SystemModstamp":"2025-03-10T10:00:00.000Z","IsDeleted":false}'),
    (3, "lead ", '{"attributes":{"type":"Lead"},"Id":500,"OwnerId":2,"CreatedDate":"2025-03-12T08:30:00.000Z","Status":"New","SystemModstamp":"2025-03-12T09:00:00.000Z","IsDeleted":false}'),
    (4, "Lead", '{"attributes":{"type":"Lead"},"Id":102,"SystemModstamp":"2025-03-12T09:00:00.000Z","IsDeleted":true}'),
    (5, "Opportunity", '{"attributes":{"type":"Opportunity"},"Id":201,"Amount":1500.25,"CloseDate":"2025-03-20","StageName":"Closed Won","SystemModstamp":"2025-03-12T09:00:00.000Z","IsDeleted":false}'),
    (6, "Task", '{"attributes":{"type":"Task"},"Id":7,"WhoId":101,"OwnerId":1,"ActivityDate":"2025-03-12T07:00:00.000Z","Type":"call","Subject":"hi","SystemModstamp":"2025-03-12T09:00:00.000Z"}'),
    (7, "Task", '{"attributes":{"type":"Task"},"Id":7,"WhoId":101,"OwnerId":1,"ActivityDate":"2025-03-12T07:00:00.000Z","Type":"call","Subject":"hi","SystemModstamp":"2025-03-12T09:00:00.000Z"}'),
    (8, "Campaign", '{"Id":1,"SystemModstamp":"2025-03-12T09:00:00.000Z"}'),
    (9, "Lead", '{"attributes":{"type":"Lead"},"Id":103,"Status":"Ne'),
    (10, "Lead", '{"attributes":{"type":"Lead"},"Status":"New","SystemModstamp":"2025-03-12T09:00:00.000Z"}'),
    (11, "Lead", '{"attributes":{"type":"Lead"},"Id":"104","SystemModstamp":"2025-03-12T09:00:00.000Z"}'),
    (12, "Lead", '{"attributes":{"type":"Lead"},"Id":105,"SystemModstamp":"31/12/2025 25:61"}'),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(rid, obj, ts("2025-03-12 10:00:00"), payload) for rid, obj, payload in LINES]
    return spark.createDataFrame(rows, CRM_SCHEMAS["crm_export_records"])


def test_quarantine_reasons_in_check_order(records):
    got = {r.record_id: r.reason for r in quarantined_export_records(records).collect()}
    assert got == {8: "bad_object", 9: "bad_json", 10: "missing_id", 11: "bad_id", 12: "bad_modstamp"}


def test_ingest_upserts_deletes_and_keeps_latest(golden, records):
    res = ingest_crm_exports(golden, records)
    actions = {(r.object_type, r.id): (r.record_id, r.action) for r in res.actions.collect()}
    assert actions == {("Lead", 101): (1, "update"), ("Lead", 500): (3, "insert"), ("Lead", 102): (4, "delete"),
                       ("Opportunity", 201): (5, "update"), ("Task", 7): (7, "update")}
    leads = {r.lead_id: r for r in res.tables["leads"].collect()}
    assert 102 not in leads
    assert leads[101].status == "Working" and leads[101].rep_id == 1 and leads[101].lead_source == "Web"
    assert leads[500].created_at == dt.datetime(2025, 3, 12, 8, 30) and leads[500].rep_id == 2
    opp = res.tables["opportunities"].where("opp_id = 201").collect()
    assert len(opp) == 1 and opp[0].amount == Decimal("1500.25") and opp[0].close_date == dt.date(2025, 3, 20)
    assert res.tables["activities"].where("activity_id = 7").count() == 1


def test_ingest_rerun_changes_nothing(spark, golden, records):
    first = ingest_crm_exports(golden, records)
    again = Crm(spark, None, {**{k: v for k, v in first.tables.items()}, "crm_export_records": records})
    second = ingest_crm_exports(again, records)
    for name, df in first.tables.items():
        assert sorted(df.collect()) == sorted(second.tables[name].collect())


def test_csv_round_trip_keeps_text_and_nulls(spark):
    # Names made up for the test: padding, a comma, a quote, a line break and a NULL.
    rows = [(1, ts("2025-03-10 00:00:00.000001"), " padded ", 3), (2, None, 'say "hi", then\nbye', 0),
            (3, ts("2025-03-10 23:59:59.999999"), None, 7)]
    schema = "lead_id bigint, created_at timestamp_ntz, rep_name string, interaction_count bigint"
    df = spark.createDataFrame(rows, schema)
    out = tempfile.mkdtemp(prefix="revpulse-test-csv-") + "/export"
    sinks.export_csv(df, out, order_by=["lead_id"])
    back = sinks.read_csv(spark, out, schema).collect()
    assert sorted(back) == sorted(df.collect())


def test_replace_days_refuses_repeated_keys(spark):
    out = tempfile.mkdtemp(prefix="revpulse-test-keys-") + "/t"
    d = dt.date(2025, 3, 10)
    df = spark.createDataFrame([(d, 1, 5), (d, 1, 6)], "metric_date date, rep_id bigint, touches int")
    with pytest.raises(sinks.KeyViolationError):
        sinks.replace_days(df, out, [d], ["metric_date", "rep_id"])


def test_upsert_keeps_stale_key_and_replace_drops_it(spark):
    base = tempfile.mkdtemp(prefix="revpulse-test-sinks-")
    d1, d2 = dt.date(2025, 3, 10), dt.date(2025, 3, 11)
    first = spark.createDataFrame([(d1, "Engaged", 1), (d1, "Unengaged", 2), (d2, "Engaged", 9)],
                                  "metric_date date, lead_stage string, leads_in_stage int")
    second = spark.createDataFrame([(d1, "Unengaged", 3)], "metric_date date, lead_stage string, leads_in_stage int")
    for mode in ("upsert", "replace"):
        path = f"{base}/{mode}"
        sinks.replace_days(first, path, [d1, d2], ["metric_date", "lead_stage"])
        if mode == "upsert":
            sinks.upsert(second, path, ["metric_date", "lead_stage"])
        else:
            sinks.replace_days(second, path, [d1], ["metric_date", "lead_stage"])
        got = {(r.metric_date, r.lead_stage): r.leads_in_stage for r in sinks.read_table(spark, path).collect()}
        assert got[(d1, "Unengaged")] == 3 and got[(d2, "Engaged")] == 9
        assert ((d1, "Engaged") in got) == (mode == "upsert")
    empty = spark.createDataFrame([], "metric_date date, lead_stage string, leads_in_stage int")
    sinks.replace_days(empty, f"{base}/replace", [d1], ["metric_date", "lead_stage"])
    got = sinks.read_table(spark, f"{base}/replace").where(F.col("metric_date") == d1).count()
    assert got == 0


def test_csv_parts_in_name_order_are_sorted(spark):
    import glob
    import random
    ids = list(range(1, 2001))
    random.Random(3).shuffle(ids)
    df = spark.createDataFrame([(i, None, f"r{i % 7}", i % 5) for i in ids],
                               "lead_id bigint, created_at timestamp_ntz, rep_name string, interaction_count bigint")
    out = tempfile.mkdtemp(prefix="revpulse-test-csv-order-") + "/export"
    sinks.export_csv(df.repartition(8), out, order_by=["lead_id"])
    seen = []
    for part in sorted(glob.glob(f"{out}/part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "lead_id,created_at,rep_name,interaction_count"
        seen += [int(line.split(",")[0]) for line in lines[1:]]
    assert seen == sorted(ids)


def test_export_records_round_trip_through_json_lines(spark, records):
    from revpulse.sources.exports import read_export_files
    out = tempfile.mkdtemp(prefix="revpulse-test-json-") + "/exports"
    records.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(out)
    back = read_export_files(spark, out)
    assert sorted(back.collect()) == sorted(records.collect())
    assert {r.record_id for r in quarantined_export_records(back).collect()} == {8, 9, 10, 11, 12}


def test_unreadable_values_keep_the_old_ones_and_null_clears_them(spark, golden):
    # A made-up line: the owner is no number, the creation time no time, and the source is null.
    line = '{"Id":101,"OwnerId":"abc","CreatedDate":"soon","LeadSource":null,"SystemModstamp":"2025-03-12T09:00:00Z"}'
    records = spark.createDataFrame([(1, "Lead", ts("2025-03-12 10:00:00"), line)], CRM_SCHEMAS["crm_export_records"])
    lead = ingest_crm_exports(golden, records).tables["leads"].where("lead_id = 101").first()
    assert (lead.rep_id, lead.created_at, lead.status, lead.lead_source) == (1, ts("2025-03-10 00:00:00"), "New", None)


def test_latest_per_key_keeps_one_row_for_each_key(spark):
    rows = [(1, 5, "a"), (1, 7, "b"), (2, None, "c"), (3, None, "d"), (3, 1, "e"), (None, 1, "f"), (None, 2, "g"), (4, 1, "h"), (4, 1, "h")]
    got = latest_per_key(spark.createDataFrame(rows, "id int, version int, name string"), "id", "version").collect()
    assert {r.id: r.name for r in got} == {1: "b", 2: "c", 3: "e", None: "g", 4: "h"} and len(got) == 5
