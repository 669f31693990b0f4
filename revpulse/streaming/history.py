"""Per-stage daily funnel movement maintained from the status-change feed.

Changes arrive in load order, so a change can land between two changes already seen and
rewrite that lead's moves. Each micro-batch N:

1. writes its changes into the history table, partitioned by (lead bucket, batch);
2. recomputes the per-(day, stage) contributions (entries, exits, forward and backward
   moves) of only the leads it touches, before and after the batch;
3. writes delta state N = delta state N-1 + (after - before), a table of at most
   days x stages rows, and derives the funnel rows of the range from it.

Every step of batch N reads state N-1 and overwrites only batch-N partitions, so a batch
replayed after a crash produces the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from revpulse.functions.dates import resolve_range, with_days
from revpulse.operators.stages import _rank, stage_changes
from revpulse.plans import sinks
from revpulse.plans.tables import path_exists
from revpulse.streaming.feeds import read_feed

HISTORY_BUCKETS = 64
_MEASURES = ("delta", "fwd", "back", "exits")


def contributions(changes: DataFrame) -> DataFrame:
    """Per (day, stage) movement of a set of whole lead histories (see funnel_stage_metrics)."""
    h = stage_changes(changes).withColumn("day", F.to_date("changed_at"))
    step = F.col("is_entry") | F.col("is_move")
    move = F.col("is_move")
    into = (h.where(step).groupBy("day", F.col("stage").alias("stage_name"))
            .agg(F.count(F.lit(1)).alias("delta"))
            .select("day", "stage_name", "delta", *[F.lit(0).cast("bigint").alias(c) for c in ("fwd", "back", "exits")]))
    out = (h.where(move).groupBy("day", F.col("prev_stage").alias("stage_name"))
           .agg((-F.count(F.lit(1))).alias("delta"),
                F.count_if(_rank("stage") > _rank("prev_stage")).alias("fwd"),
                F.count_if(_rank("stage") < _rank("prev_stage")).alias("back"),
                F.count(F.lit(1)).alias("exits")))
    return into.unionByName(out)


def _signed(df: DataFrame, sign: int) -> DataFrame:
    return df.select("day", "stage_name", *[(F.col(c) * sign).alias(c) for c in _MEASURES])


def funnel_from_deltas(deltas: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """funnel_stage_metrics rows of the range from accumulated per-(day, stage) deltas."""
    stages = deltas.select("stage_name").distinct()
    grid = with_days(stages, start, end, "day").select("day", "stage_name",
                                                       *[F.lit(0).cast("bigint").alias(c) for c in _MEASURES])
    w = Window.partitionBy("stage_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    t = (deltas.where(F.col("day") <= F.lit(end)).select("day", "stage_name", *_MEASURES).unionByName(grid)
         .groupBy("day", "stage_name").agg(*[F.sum(c).alias(c) for c in _MEASURES])
         .withColumn("occupancy", F.sum("delta").over(w))
         .where(F.col("day") >= F.lit(start)))
    return t.select(F.col("day").alias("metric_date"), "stage_name",
                    F.col("occupancy").cast("int").alias("leads_in_stage"),
                    F.col("fwd").cast("int").alias("moved_forward"),
                    F.col("back").cast("int").alias("moved_backward"),
                    F.col("exits").cast("int").alias("exited_stage"))


def _history_writer(spark: SparkSession, out: str, start: dt.date, end: dt.date):
    history, deltas_path, funnel_path = f"{out}/history", f"{out}/stage_deltas", f"{out}/funnel_stage_metrics"
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]

    def write(batch: DataFrame, epoch: int) -> None:
        rows = (batch.withColumn("lead_bucket", F.pmod(F.col("lead_id"), F.lit(HISTORY_BUCKETS)).cast("int"))
                .withColumn("epoch", F.lit(epoch).cast("bigint")))
        stage = sinks.StagedFrame(rows, "history-batch")
        try:
            new = stage.df
            buckets = sorted(r[0] for r in new.select("lead_bucket").distinct().collect())
            if not buckets:
                return
            touched = new.select("lead_id").distinct()
            if path_exists(spark, history):
                past = (spark.read.parquet(history).where(F.col("lead_bucket").isin(buckets)
                                                          & (F.col("epoch") < epoch))
                        .join(touched, "lead_id", "left_semi"))
            else:
                past = new.limit(0)
            cols = ["change_id", "lead_id", "changed_at", "stage_name"]
            before = contributions(past.select(cols))
            after = contributions(past.select(cols).unionByName(new.select(cols)))
            parts = [_signed(after, 1), _signed(before, -1)]
            prior_stages: set[str] = set()
            if path_exists(spark, deltas_path):
                prior = spark.read.parquet(deltas_path).where(F.col("epoch") == F.lit(_last_epoch(spark, deltas_path, epoch)))
                parts.append(prior.select("day", "stage_name", *_MEASURES))
                prior_stages = {r[0] for r in prior.select("stage_name").distinct().collect()}
            acc = parts[0]
            for p in parts[1:]:
                acc = acc.unionByName(p)
            state = (acc.groupBy("day", "stage_name").agg(*[F.sum(c).alias(c) for c in _MEASURES])
                     .withColumn("epoch", F.lit(epoch).cast("bigint")))
            (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("lead_bucket", "epoch").parquet(history))
            (state.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("epoch").parquet(deltas_path))
            current = spark.read.parquet(deltas_path).where(F.col("epoch") == epoch)
            # A change moves only its own day and later ones (occupancy carries forward), so
            # only those days are rewritten, unless a stage appears for the first time.
            first_day = new.agg(F.min(F.to_date("changed_at"))).first()[0]
            stages_now = {r[0] for r in current.select("stage_name").distinct().collect()}
            redo = days if (stages_now - prior_stages) else [d for d in days if d >= first_day]
            if redo:
                rows = funnel_from_deltas(current, start, end).where(F.col("metric_date") >= F.lit(redo[0]))
                sinks.replace_days(rows, funnel_path, redo, ["metric_date", "stage_name"], "created_at")
        finally:
            stage.close()
    return write


def _last_epoch(spark: SparkSession, deltas_path: str, before: int) -> int:
    """The latest delta state written by an earlier batch (batches may be empty)."""
    last = spark.read.parquet(deltas_path).where(F.col("epoch") < before).agg(F.max("epoch")).first()[0]
    return -1 if last is None else int(last)


def start_stage_history_stream(spark: SparkSession, source: str, out: str, checkpoint: str, start, end,
                               files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    s, e = resolve_range(start, end)
    changes = read_feed(spark, source, "stage_history", files_per_batch)
    q = (changes.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(_history_writer(spark, out, s, e)))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def stage_funnel(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_table(spark, f"{out}/funnel_stage_metrics").select(
        "metric_date", "stage_name", "leads_in_stage", "moved_forward", "moved_backward", "exited_stage")
