"""Declared metric tables: columns, types, defaults and keys."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


@dataclass(frozen=True)
class MetricTable:
    name: str
    columns: tuple[tuple[str, DataType], ...]
    keys: tuple[str, ...]
    audit_column: str = "updated_at"

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    def default(self, column: str):
        """Counts and money default to 0; ratios and means (scale 4) and text to NULL."""
        t = dict(self.columns)[column]
        if isinstance(t, (IntegerType, LongType)):
            return 0
        if isinstance(t, DecimalType) and t.scale == 2:
            return 0
        return None


_I, _L, _D, _S = IntegerType(), LongType(), DateType(), StringType()


def _dec(p, s):
    return DecimalType(p, s)


METRIC_TABLES: dict[str, MetricTable] = {t.name: t for t in (
    MetricTable("exec_funnel_daily", (
        ("metric_date", _D), ("leads_created", _I), ("leads_engaged", _I), ("opps_created", _I),
        ("opps_won", _I), ("opps_lost", _I), ("pipeline_created", _dec(14, 2)), ("revenue_won", _dec(14, 2)),
        ("lead_to_opp_conv_pct", _dec(9, 4)), ("avg_days_to_first_touch", _dec(12, 4)),
        ("avg_days_lead_to_opp", _dec(12, 4))), ("metric_date",)),
    MetricTable("lead_stage_snapshot_daily", (
        ("metric_date", _D), ("lead_stage", _S), ("leads_in_stage", _I)), ("metric_date", "lead_stage")),
    MetricTable("rep_efficiency_daily", (
        ("metric_date", _D), ("rep_id", _L), ("touches", _I), ("leads_created", _I), ("opps_created", _I),
        ("pipeline_created", _dec(14, 2)), ("revenue_won", _dec(14, 2)), ("touches_per_opp", _dec(12, 4))),
        ("metric_date", "rep_id")),
    MetricTable("daily_lead_funnel", (
        ("metric_date", _D), ("lead_source", _S), ("total_leads", _I), ("new_leads", _I),
        ("qualified_leads", _I), ("opps_created", _I)), ("metric_date", "lead_source")),
    MetricTable("rep_daily_activity", (
        ("metric_date", _D), ("rep_id", _L), ("rep_name", _S), ("calls", _I), ("emails", _I),
        ("meetings", _I), ("total_activities", _I)), ("metric_date", "rep_id")),
    MetricTable("rep_daily_opportunities", (
        ("metric_date", _D), ("rep_id", _L), ("rep_name", _S), ("opps_created", _I),
        ("pipeline_created", _dec(14, 2)), ("opps_won", _I), ("revenue_won", _dec(14, 2))),
        ("metric_date", "rep_id")),
    MetricTable("lead_status_snapshot", (
        ("metric_date", _D), ("status", _S), ("leads_in_status", _I), ("avg_age_days", _dec(12, 4))),
        ("metric_date", "status")),
    MetricTable("daily_lead_metrics", (
        ("metric_date", _D), ("new_leads", _I), ("qualified_leads", _I), ("disqualified_leads", _I),
        ("meetings_scheduled", _I), ("opportunities_created", _I), ("deals_won", _I), ("deals_lost", _I),
        ("revenue_won", _dec(12, 2))), ("metric_date",), "created_at"),
    MetricTable("rep_daily_metrics", (
        ("metric_date", _D), ("rep_id", _L), ("calls_made", _I), ("emails_sent", _I), ("meetings_held", _I),
        ("opps_created", _I), ("deals_won", _I), ("revenue_won", _dec(12, 2))), ("metric_date", "rep_id"),
        "created_at"),
    MetricTable("funnel_stage_metrics", (
        ("metric_date", _D), ("stage_name", _S), ("leads_in_stage", _I), ("moved_forward", _I),
        ("moved_backward", _I), ("exited_stage", _I)), ("metric_date", "stage_name"), "created_at"),
    MetricTable("opportunity_flow_by_owner", (
        ("metric_date", _D), ("rep_id", _L), ("opps_created", _I), ("pipeline_created", _dec(18, 2)), ("opps_won", _I),
        ("revenue_won", _dec(18, 2)), ("opps_lost", _I), ("open_opps", _I), ("open_pipeline", _dec(18, 2))),
        ("metric_date", "rep_id")),
)}


def conform(df: DataFrame, table: str | MetricTable) -> DataFrame:
    """Give rows the declared columns of a metric table: declared order and types, defaults
    for absent columns (0 for counts and money, NULL for ratios and text); extra columns
    are dropped. Casts run under ANSI rules, so an overflowing value raises."""
    t = METRIC_TABLES[table] if isinstance(table, str) else table
    present = set(df.columns)
    cols = []
    for name, dtype in t.columns:
        src = F.col(name) if name in present else F.lit(t.default(name))
        if name in present and t.default(name) is not None:
            src = F.coalesce(src, F.lit(t.default(name)))
        cols.append(src.cast(dtype).alias(name))
    return df.select(*cols)


def create_if_absent(spark: SparkSession, table: str | MetricTable, path: str) -> bool:
    """Create an empty, day-partitioned table at ``path`` when none exists; True if created."""
    t = METRIC_TABLES[table] if isinstance(table, str) else table
    if path_exists(spark, path):
        return False
    schema = StructType(t.schema.fields + [StructField(t.audit_column, TimestampType(), True)])
    spark.createDataFrame([], schema).write.partitionBy("metric_date").mode("overwrite").parquet(path)
    return True


def read_metric_table(spark: SparkSession, table: str | MetricTable, path: str) -> DataFrame:
    """Read a metric table with its declared schema (and audit column), so a table that
    holds no rows yet, a folder without data files, reads as empty instead of failing."""
    t = METRIC_TABLES[table] if isinstance(table, str) else table
    schema = StructType(t.schema.fields + [StructField(t.audit_column, TimestampType(), True)])
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def partition_days(spark: SparkSession, path: str, column: str = "metric_date") -> set:
    """Days present as ``column=YYYY-MM-DD`` partition folders under ``path`` (a listing)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return set()
    days = set()
    prefix = column + "="
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            days.add(dt.date.fromisoformat(name[len(prefix):]))
    return days
