"""Merge raw lead export lines into the leads table continuously.

Lines are judged and mapped as in batch ingestion. Each micro-batch keeps, per lead Id,
its newest valid line, then applies it only when it is newer (by SystemModstamp, then
record_id) than the version already applied, so a late, older line changes nothing and a
replayed batch rewrites nothing. The applied version is stored with each row; rows live in
lead-id buckets, and a batch rewrites only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revpulse.plans import sinks
from revpulse.plans.tables import path_exists
from revpulse.sources.exports import MAPPINGS, field_value, judged_lines, latest_versions
from revpulse.streaming.feeds import read_feed

LEAD_BUCKETS = 64
LEAD_COLUMNS = ("rep_id", "created_at", "status", "lead_source", "company", "modified_at")
OUTPUT_COLUMNS = ("lead_id", "deleted") + LEAD_COLUMNS
STATE_DDL = ("lead_id bigint, deleted boolean, rep_id bigint, created_at timestamp_ntz, status string, "
             "lead_source string, company string, modified_at timestamp_ntz, version_stamp timestamp_ntz, "
             "version_record bigint")


def _latest_mirror_rows(leads: DataFrame) -> DataFrame:
    cols = ["lead_id", *LEAD_COLUMNS]
    return (leads.where(F.col("lead_id").isNotNull()).groupBy("lead_id")
            .agg(F.max_by(F.struct(*cols[1:]), F.struct("modified_at")).alias("m"))
            .select("lead_id", *[F.col(f"m.{c}").alias(c) for c in LEAD_COLUMNS]))


def apply_lead_versions(spark: SparkSession, batch: DataFrame, leads: DataFrame, out: str) -> None:
    """Apply one batch of export lines to the applied-leads table at ``out``."""
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    _, _, mapping = MAPPINGS["Lead"]
    winners = (latest_versions(batch).where(F.col("object") == "Lead")
               .withColumnRenamed("id", "lead_id")
               .withColumn("lead_bucket", F.pmod(F.col("lead_id"), F.lit(LEAD_BUCKETS)).cast("int")))
    stage = sinks.StagedFrame(winners, "export-batch")
    try:
        w = stage.df
        buckets = sorted(r[0] for r in w.select("lead_bucket").distinct().collect())
        if not buckets:
            return
        if path_exists(spark, out):
            applied = (spark.read.parquet(out).where(F.col("lead_bucket").isin(buckets))
                       .join(w.select("lead_id"), "lead_id", "left_semi"))
        else:
            applied = spark.createDataFrame([], STATE_DDL)
        prev_cols = ["deleted", *LEAD_COLUMNS, "version_stamp", "version_record"]
        prev = applied.select("lead_id", *[F.col(c).alias(f"p_{c}") for c in prev_cols])
        mirror = (_latest_mirror_rows(leads.join(w.select("lead_id"), "lead_id", "left_semi"))
                  .select("lead_id", *[F.col(c).alias(f"m_{c}") for c in LEAD_COLUMNS]))
        j = w.join(prev, "lead_id", "left").join(mirror, "lead_id", "left")
        newer = (F.col("p_version_stamp").isNull()
                 | (F.struct("modstamp", "record_id") > F.struct("p_version_stamp", "p_version_record")))
        j = j.where(newer)
        had_row = F.col("p_version_stamp").isNotNull()
        built = []
        for c in LEAD_COLUMNS:
            old = F.when(had_row, F.when(~F.col("p_deleted"), F.col(f"p_{c}"))).otherwise(F.col(f"m_{c}"))
            value = field_value(mapping[c], old, session_tz)
            built.append(F.when(F.col("is_deleted"), F.lit(None)).otherwise(value)
                         .cast(leads.schema[c].dataType).alias(c))
        rows = j.select("lead_id", F.col("is_deleted").alias("deleted"), *built,
                        F.col("modstamp").alias("version_stamp"), F.col("record_id").alias("version_record"),
                        "lead_bucket")
        sinks.upsert(rows, out, ["lead_id"], partition_col="lead_bucket")
    finally:
        stage.close()


def start_export_stream(spark: SparkSession, source: str, leads: DataFrame, out: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream export lines from ``source``; applied leads go to ``out/leads`` and each
    batch's invalid lines, with their reason, to ``out/quarantine``."""
    lines = read_feed(spark, source, "crm_export_records", files_per_batch)

    def write(batch: DataFrame, epoch: int) -> None:
        bad = (judged_lines(batch).where(F.col("reason").isNotNull())
               .select("record_id", "object_type", "reason", "payload", F.lit(epoch).cast("bigint").alias("epoch")))
        (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(f"{out}/quarantine"))
        apply_lead_versions(spark, batch, leads, f"{out}/leads")

    q = lines.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def applied_leads(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/leads").select(*OUTPUT_COLUMNS)
