"""Continuous maintenance of metric tables from CRM feeds.

Each job reads a feed folder of Parquet files as a stream (files are taken oldest first),
keeps its aggregation state in Spark's state store under ``checkpoint``, and after every
micro-batch upserts the changed rows into its output table with a keyed, idempotent write:
replaying a batch after a crash writes the same values again. No watermark is set, so a
late row, however late, updates the day it belongs to; state is bounded by the number of
output keys (days x reps, or leads), not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revpulse.functions.text import code_equals
from revpulse.plans import sinks
from revpulse.plans.tables import path_exists
from revpulse.sources.crm import CRM_SCHEMAS

BatchWriter = Callable[[DataFrame, int], None]
LEAD_BUCKETS = 64


def read_feed(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source`` (recursively) with the CRM schema of ``table``."""
    reader = spark.readStream.schema(CRM_SCHEMAS[table]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(stream: DataFrame, writer: BatchWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    q = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(writer)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


# ---- per-rep daily activity -----------------------------------------------------------------

ACTIVITY_KEYS = ["metric_date", "rep_id"]


def rep_activity_updates(activities: DataFrame, reps: DataFrame) -> DataFrame:
    """Running per (day, rep) activity counts of a stream, reps mapped or -1 'Unassigned'.

    The state is kept by rep id; names are added to the counts, so a renamed rep keeps counting."""
    known = reps.select(F.col("rep_id").alias("_rid"), F.lit(True).alias("_k"))
    names = reps.select("rep_id", "rep_name", F.lit(True).alias("_named"))
    rows = (activities.where(F.col("activity_ts").isNotNull())
            .join(known, activities["rep_id"] == known["_rid"], "left")
            .select(F.to_date("activity_ts").alias("metric_date"),
                    F.when(F.col("_k"), F.col("rep_id")).otherwise(F.lit(-1).cast("bigint")).alias("rep_id"),
                    "activity_type"))
    counts = (rows.groupBy("metric_date", "rep_id")
              .agg(F.count_if(code_equals("activity_type", "call")).cast("int").alias("calls"),
                   F.count_if(code_equals("activity_type", "email")).cast("int").alias("emails"),
                   F.count_if(code_equals("activity_type", "meeting")).cast("int").alias("meetings"),
                   F.count(F.lit(1)).cast("int").alias("total_activities")))
    return counts.join(names, "rep_id", "left").select(
        "metric_date", "rep_id", F.when(F.col("_named"), F.col("rep_name")).otherwise(F.lit("Unassigned")).alias("rep_name"),
        "calls", "emails", "meetings", "total_activities")


def keyed_upsert_writer(out: str, keys: list[str], partition_col: str = "metric_date") -> BatchWriter:
    def write(batch: DataFrame, _epoch: int) -> None:
        sinks.upsert(batch, out, keys, partition_col=partition_col)
    return write


def start_rep_activity_stream(spark: SparkSession, source: str, reps: DataFrame, out: str, checkpoint: str,
                              files_per_batch: int | None = None, available_now: bool = True,
                              writer: BatchWriter | None = None) -> StreamingQuery:
    """Keep ``out`` equal to the per-rep daily activity table over the rows seen so far.

    Restarting with the same ``checkpoint`` resumes after the last committed batch; a batch
    interrupted during its write is replayed and its keyed upsert rewrites the same values.
    """
    stream = rep_activity_updates(read_feed(spark, source, "activities", files_per_batch), reps)
    return _run(stream, writer or keyed_upsert_writer(out, ACTIVITY_KEYS), checkpoint, available_now)


# ---- newly engaged leads per day -------------------------------------------------------------

def _engaged_writer(out: str, leads: DataFrame) -> BatchWriter:
    """Move each lead whose earliest touch changed to its new day, then recount the days
    it left and entered. Counts are written before the per-lead table, both derived from
    the per-lead table as it stood before the batch, so a replay recomputes the same days.
    Days of the per-lead table are replaced from a copy, since they also hold other leads.

    Only leads present in ``leads`` count; the check runs on the batch's updated ids.
    A lead's earliest touch only moves earlier, so its previous day is on or after its new
    day and the lookup reads only partitions from the batch's earliest new day onward."""
    leads_path, counts_path = f"{out}/engaged_leads", f"{out}/leads_engaged_daily"

    def write(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        known = leads.join(batch.select("lead_id"), "lead_id", "left_semi").select("lead_id").distinct()
        updated = (batch.join(known, "lead_id", "left_semi")
                   .select("lead_id", "first_touch_at", F.to_date("first_touch_at").alias("metric_date")))
        stage = sinks.StagedFrame(updated, "engaged")
        try:
            upd = stage.df
            new_days = {r[0] for r in upd.select("metric_date").distinct().collect()}
            if not new_days:
                return
            sinks.finish_interrupted_writes(spark, leads_path)
            if path_exists(spark, leads_path):
                # With a schema, a table without data files yet reads as empty.
                current = spark.read.schema(upd.schema).parquet(leads_path).where(F.col("metric_date") >= F.lit(min(new_days)))
                old_days = {r[0] for r in current.join(upd.select("lead_id"), "lead_id", "left_semi")
                            .select("metric_date").distinct().collect()}
                kept = (current.where(F.col("metric_date").isin(sorted(new_days | old_days)))
                        .join(upd.select("lead_id"), "lead_id", "left_anti"))
                state = kept.select("lead_id", "first_touch_at", "metric_date").unionByName(upd)
            else:
                old_days, state = set(), upd
            days = sorted(new_days | old_days)
            state_stage = sinks.StagedFrame(state, "engaged-state")
            try:
                counts = (state_stage.df.groupBy("metric_date")
                          .agg(F.count(F.lit(1)).cast("int").alias("leads_engaged")))
                sinks.replace_days(counts, counts_path, days, ["metric_date"])
                sinks.replace_days(state_stage.df, leads_path, days, ["lead_id"], keep_copy=True)
            finally:
                state_stage.close()
        finally:
            stage.close()
    return write


def start_lead_engagement_stream(spark: SparkSession, source: str, leads: DataFrame, out: str, checkpoint: str,
                                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Daily count of newly engaged leads: each known lead counts on the day of its
    earliest touch seen so far, moving days when an earlier touch arrives late. The
    earliest touch per lead is the stream's state (a min aggregation)."""
    acts = read_feed(spark, source, "activities", files_per_batch)
    firsts = (acts.where(F.col("lead_id").isNotNull() & F.col("activity_ts").isNotNull())
              .groupBy("lead_id").agg(F.min("activity_ts").alias("first_touch_at")))
    return _run(firsts, _engaged_writer(out, leads), checkpoint, available_now)


def leads_engaged_daily(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_table(spark, f"{out}/leads_engaged_daily").select("metric_date", "leads_engaged")


# ---- interaction counts per lead -------------------------------------------------------------

def _lead_rows(leads: DataFrame, reps: DataFrame) -> DataFrame:
    rows = leads.groupBy("lead_id", "created_at", "rep_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return (rows.join(reps.select("rep_id", "rep_name"), "rep_id", "left")
            .groupBy("lead_id", "created_at", "rep_name").agg(F.sum("n_rows").alias("n_rows"))
            .withColumn("lead_bucket", F.pmod(F.col("lead_id"), F.lit(LEAD_BUCKETS)).cast("int")))


def init_interaction_counts(leads: DataFrame, reps: DataFrame, out: str) -> None:
    """Start the output with every lead at 0 interactions (bucketed by lead_id)."""
    base = _lead_rows(leads, reps).select("lead_id", "created_at", "rep_name",
                                          F.lit(0).cast("bigint").alias("interaction_count"), "lead_bucket")
    sinks._write_partitions(base.withColumn("updated_at", F.current_timestamp()), out, "lead_bucket")


def start_interaction_count_stream(spark: SparkSession, source: str, leads: DataFrame, reps: DataFrame, out: str,
                                   checkpoint: str, files_per_batch: int | None = None,
                                   available_now: bool = True) -> StreamingQuery:
    """Keep every lead's interaction count current: the running count per lead is stream
    state; each batch rewrites only the lead buckets whose counts changed."""
    if not path_exists(spark, out):
        init_interaction_counts(leads, reps, out)
    inter = read_feed(spark, source, "interactions", files_per_batch)
    counts = (inter.where(F.col("lead_id").isNotNull() & F.col("interaction_id").isNotNull())
              .groupBy("lead_id").agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, _epoch: int) -> None:
        # Only the leads of this batch are aggregated; their ids are few and broadcast.
        lead_rows = _lead_rows(leads.join(batch.select("lead_id"), "lead_id", "left_semi"), reps)
        rows = (batch.join(lead_rows, "lead_id", "inner")
                .select("lead_id", "created_at", "rep_name",
                        (F.col("n") * F.col("n_rows")).cast("bigint").alias("interaction_count"), "lead_bucket"))
        sinks.upsert(rows, out, ["lead_id"], partition_col="lead_bucket")

    return _run(counts, write, checkpoint, available_now)


def interaction_counts(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.parquet(out)
            .select("lead_id", "created_at", "rep_name", "interaction_count")
            .orderBy("lead_id"))
