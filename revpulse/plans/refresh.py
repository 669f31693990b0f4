"""Daily refresh, backfills, the run log and freshness monitoring.

A refresh recomputes the daily metric tables for a set of days in one plan per table
(grouped by day, whatever the range), replaces those days in each table, and only then
appends one run-log row per day. A run that stops part way leaves some days written but
unlogged; rerunning recomputes every unlogged day, so the tables end as after an
uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, MapType, StringType, StructField, StructType, TimestampType

from revpulse.functions.dates import resolve_range, with_days
from revpulse.operators import deals, funnel, leads as lead_ops, reps as rep_ops, stages
from revpulse.plans.first_touches import FirstTouches
from revpulse.plans.sinks import KeyViolationError, key_violations, replace_days
from revpulse.plans.tables import METRIC_TABLES, conform, path_exists
from revpulse.sources.crm import Crm

Builder = Callable[..., DataFrame]

# The daily metric tables a refresh rewrites, in write order, and how each is computed.
# Builders take (crm, start, end) and may take precomputed first-touch times.
DAILY_TABLES: dict[str, Builder] = {
    "exec_funnel_daily": lambda c, s, e, touches=None: funnel.exec_funnel_daily(
        c.leads, c.activities, c.opportunities, s, e, touches),
    "lead_stage_snapshot_daily": lambda c, s, e, touches=None: lead_ops.lead_stage_snapshot_daily(
        c.leads, c.activities, c.opportunities, s, e, touches),
    "rep_efficiency_daily": lambda c, s, e: rep_ops.rep_efficiency_daily(
        c.reps, c.leads, c.activities, c.opportunities, s, e),
    "daily_lead_funnel": lambda c, s, e: funnel.daily_lead_funnel(c.leads, c.opportunities, s, e),
    "rep_daily_activity": lambda c, s, e: rep_ops.rep_daily_activity(c.activities, c.reps, s, e),
    "rep_daily_opportunities": lambda c, s, e: rep_ops.rep_daily_opportunities(
        c.opportunities, c.leads, c.reps, s, e),
    "lead_status_snapshot": lambda c, s, e: lead_ops.lead_status_snapshot(c.leads, s, e),
}

# Declared tables that a refresh writes only when asked to.
DECLARED_TABLES: dict[str, Builder] = {
    "daily_lead_metrics": lambda c, s, e: funnel.daily_lead_metrics(c.leads, c.activities, c.opportunities, s, e),
    "rep_daily_metrics": lambda c, s, e: rep_ops.rep_daily_metrics(c.activities, c.opportunities, c.leads, c.reps, s, e),
    "funnel_stage_metrics": lambda c, s, e: stages.funnel_stage_metrics(c.stage_history, s, e),
}
# Tables with a job of their own.
OTHER_TABLES: dict[str, Builder] = {
    "opportunity_flow_by_owner": lambda c, s, e: deals.opportunity_flow_by_owner(c.opportunity_versions, c.reps, s, e),
}
BUILDERS = DAILY_TABLES | DECLARED_TABLES | OTHER_TABLES

BACKFILLS = "backfills"
RUN_LOG = "run_log"
FIRST_TOUCHES = "first_touches"
RUN_LOG_SCHEMA = StructType([
    StructField("metric_date", DateType(), False),
    StructField("rows_written", MapType(StringType(), LongType()), True),
    StructField("finished_at", TimestampType(), True),
    StructField("run_id", StringType(), True),
])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def check_rep_keys(reps: DataFrame) -> None:
    """Per-rep tables are keyed on rep_id: a NULL or repeated id refuses the whole refresh."""
    bad = key_violations(reps, ["rep_id"]).limit(5).collect()
    if bad:
        raise KeyViolationError(f"reps has NULL or repeated rep_id: {bad}")


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day from start to end, both included."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _log_rows(spark: SparkSession, written: dict[str, dict], finished: dt.datetime, run_id: str) -> DataFrame:
    """One run-log row per day: rows each refreshed table now holds that day (0 allowed)."""
    days = sorted(set().union(*written.values()))
    rows = [(d, {t: int(counts[d]) for t, counts in written.items() if d in counts}, finished, run_id) for d in days]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def refresh_tables(crm: Crm, root: str, days_of: dict[str, Sequence[dt.date]], run_id: str | None = None,
                   parallel_tables: int = 4) -> DataFrame:
    """Recompute each table of ``days_of`` for its days, replace those days, then append the run log.

    A table is computed once for the span of its days (one plan, one scan per source) and only
    the listed days are written. The tables are independent, so up to ``parallel_tables`` of
    them are submitted as concurrent Spark jobs; the run log, one row per day with the rows of
    the tables refreshed for it, is appended only after every table has been written. Returns
    the log rows appended.
    """
    spark = crm.spark
    days_of = {t: sorted(set(days)) for t, days in days_of.items() if days}
    if not days_of:
        return spark.createDataFrame([], RUN_LOG_SCHEMA).drop("run_id")
    if {"rep_efficiency_daily", "rep_daily_metrics"} & set(days_of):
        check_rep_keys(crm.reps)
    shared = {"exec_funnel_daily", "lead_stage_snapshot_daily"} & set(days_of)
    # First touch depends on the whole activity history; it is kept between refreshes.
    touches = FirstTouches(spark, table_path(root, FIRST_TOUCHES)).up_to_date(crm.activities) if shared else None

    def write_table(t: str) -> dict:
        build, days = BUILDERS[t], days_of[t]
        s, e = days[0], days[-1]
        frame = build(crm, s, e, touches) if t in shared else build(crm, s, e)
        if len(days) != (e - s).days + 1:
            frame = frame.where(F.col("metric_date").isin(days))
        return replace_days(conform(frame, t), table_path(root, t), days, METRIC_TABLES[t].keys,
                            METRIC_TABLES[t].audit_column)

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        futures = {t: pool.submit(write_table, t) for t in days_of}
        written = {t: futures[t].result() for t in days_of}
    run_id = run_id or uuid.uuid4().hex
    finished = dt.datetime.now(dt.timezone.utc)
    _log_rows(spark, written, finished, run_id).write.mode("append").parquet(table_path(root, RUN_LOG))
    return (spark.read.parquet(table_path(root, RUN_LOG)).where(F.col("run_id") == run_id).drop("run_id"))


def refresh_days(crm: Crm, root: str, days: Sequence[dt.date], tables: Sequence[str] = tuple(DAILY_TABLES),
                 run_id: str | None = None, parallel_tables: int = 4) -> DataFrame:
    """``refresh_tables`` with the same days for every table."""
    return refresh_tables(crm, root, {t: days for t in tables}, run_id, parallel_tables)


def start_backfill(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> str:
    """Record a backfill's range before its first write; returns the id that its log rows carry."""
    run_id = uuid.uuid4().hex
    row = [(run_id, start, end, dt.datetime.now(dt.timezone.utc))]
    (spark.createDataFrame(row, "run_id string, start date, end date, started_at timestamp")
     .write.mode("append").parquet(table_path(root, BACKFILLS)))
    return run_id


def backfill_date_range(crm: Crm, root: str, start, end, tables: Sequence[str] = tuple(DAILY_TABLES)) -> DataFrame:
    """Recompute every day of an inclusive range; a start after the end writes nothing."""
    s, e = resolve_range(start, end)
    if {"rep_efficiency_daily", "rep_daily_metrics"} & set(tables):
        check_rep_keys(crm.reps)
    return refresh_days(crm, root, days_between(s, e), tables, start_backfill(crm.spark, root, s, e))


def last_n_days(n: int, today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The n days before ``today``: today - n to today - 1, both included."""
    if n < 1:
        raise ValueError("n must be at least 1")
    today = today or dt.date.today()
    return today - dt.timedelta(days=n), today - dt.timedelta(days=1)


def backfill_last_n_days(crm: Crm, root: str, n: int = 30, today: dt.date | None = None) -> DataFrame:
    s, e = last_n_days(n, today)
    return backfill_date_range(crm, root, s, e)


def run_daily_metrics(crm: Crm, root: str, run_date: dt.date | None = None,
                      today: dt.date | None = None) -> DataFrame:
    """The daily entry point: refresh one day, by default yesterday."""
    if run_date is None:
        run_date = (today or dt.date.today()) - dt.timedelta(days=1)
    return backfill_date_range(crm, root, run_date, run_date)


def interrupted_backfill(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> tuple[str | None, set[dt.date]]:
    """The id of the latest backfill of exactly this range, and the days it logged. Days that
    other runs logged do not count: the sources may have changed since."""
    if not path_exists(spark, table_path(root, BACKFILLS)):
        return None, set()
    runs = spark.read.parquet(table_path(root, BACKFILLS)).where((F.col("start") == F.lit(start)) & (F.col("end") == F.lit(end)))
    run_id = runs.agg(F.max_by("run_id", "started_at")).first()[0]
    if run_id is None or not path_exists(spark, table_path(root, RUN_LOG)):
        return run_id, set()
    log = spark.read.parquet(table_path(root, RUN_LOG)).where(F.col("run_id") == run_id)
    return run_id, {r[0] for r in log.select("metric_date").distinct().collect()}


def resume_backfill(crm: Crm, root: str, start, end) -> DataFrame:
    """Finish a backfill that stopped part way: recompute every day of the range that this very
    backfill has not logged, then return each day's latest log entry."""
    s, e = resolve_range(start, end)
    run_id, done = interrupted_backfill(crm.spark, root, s, e)
    missing = sorted(set(days_between(s, e)) - done)
    if missing:
        refresh_days(crm, root, missing, run_id=run_id)
    return latest_log(crm.spark, root, s, e)


def latest_log(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Each day's most recent run-log row in the range."""
    log = spark.read.parquet(table_path(root, RUN_LOG)).where(
        F.col("metric_date").between(F.lit(start), F.lit(end)))
    return (log.groupBy("metric_date")
            .agg(F.max_by(F.struct("rows_written", "finished_at"), "finished_at").alias("last"))
            .select("metric_date", "last.rows_written", "last.finished_at"))


def metrics_freshness(refresh_runs: DataFrame, start, end) -> DataFrame:
    """Per day and metric table: refresh attempts, failures, the last success and whether
    the day is fresh. Days with no run at all appear with zeros."""
    s, e = resolve_range(start, end)
    tables = refresh_runs.select("table_name").distinct()
    grid = with_days(tables, s, e).select("metric_date", "table_name", F.lit(0).alias("is_run"),
                                          F.lit(None).cast("timestamp").alias("finished_at"),
                                          F.lit(None).cast("string").alias("status"))
    runs = (refresh_runs.where(F.col("metric_date").between(F.lit(s), F.lit(e)))
            .select("metric_date", "table_name", F.lit(1).alias("is_run"), "finished_at", "status"))
    agg = (grid.unionByName(runs).groupBy("metric_date", "table_name")
           .agg(F.sum("is_run").cast("bigint").alias("attempts"),
                F.count_if(F.col("status") == "failed").cast("bigint").alias("failures"),
                F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias("last_success_at")))
    return agg.withColumn("is_fresh", F.col("last_success_at").isNotNull())


def late_activity_days(activities: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Activity days holding rows logged at or after ``cutoff`` for a day before the
    cutoff's day: the only metric days a new load changes."""
    cut = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    late = activities.where((F.col("logged_at") >= cut) & F.col("activity_ts").isNotNull()
                            & (F.to_date("activity_ts") < F.lit(cutoff.date())))
    per_rep = (late.groupBy(F.to_date("activity_ts").alias("metric_date"), "rep_id")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.max(F.timestamp_diff("MICROSECOND", F.col("activity_ts"), F.col("logged_at"))).alias("mx")))
    return (per_rep.groupBy("metric_date")
            .agg(F.sum("n").cast("bigint").alias("late_rows"),
                 F.count("rep_id").cast("bigint").alias("late_reps"),
                 F.floor(F.max("mx") / F.lit(86_400_000_000)).cast("int").alias("max_delay_days")))


def refresh_activity_days(new_rows: DataFrame, activities: DataFrame, reps: DataFrame, path: str) -> list[dt.date]:
    """Incrementally refresh the per-rep activity table after a load: find the days the
    new rows fall on and rewrite only those days from all activities. Returns the days."""
    days = sorted(r[0] for r in new_rows.where(F.col("activity_ts").isNotNull())
                  .select(F.to_date("activity_ts").alias("d")).distinct().collect())
    if not days:
        return []
    s, e = days[0], days[-1]
    # The span bounds reach the Parquet scan; the day list drops rows of untouched days
    # before the aggregation, so a single very late row does not widen the work.
    touched = activities.where(F.to_date("activity_ts").isin(days))
    rows = rep_ops.rep_daily_activity(touched, reps, s, e)
    replace_days(conform(rows, "rep_daily_activity"), path, days, METRIC_TABLES["rep_daily_activity"].keys)
    return days


def run_log_freshness(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Per day of the range: the last successful refresh recorded in this library's run log
    and whether there is one; days never refreshed appear with NULL."""
    s, e = resolve_range(start, end)
    path = table_path(root, RUN_LOG)
    log = (spark.read.parquet(path) if path_exists(spark, path)
           else spark.createDataFrame([], RUN_LOG_SCHEMA))
    last = (log.where(F.col("metric_date").between(F.lit(s), F.lit(e)))
            .groupBy("metric_date").agg(F.max("finished_at").alias("last_success_at"),
                                        F.count(F.lit(1)).alias("runs")))
    grid = with_days(spark.range(1).select(), s, e)
    return (grid.join(F.broadcast(last), "metric_date", "left")  # at most one row per day
            .select("metric_date", "last_success_at", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
                    F.col("last_success_at").isNotNull().alias("is_fresh")))
