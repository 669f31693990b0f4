"""Keyed writes of day-partitioned metric tables.

Metric tables are Parquet folders partitioned by ``metric_date``. Two write modes exist:

* ``replace_days`` deletes every row of the given days and writes the new rows, so no stale
  key survives; a day given no rows ends empty. Other days are untouched.
* ``upsert`` adds new keys and overwrites matching keys, keeping every other row of the
  touched days (a stale key survives), like an insert with a conflict update.

Both compute the new rows once into a staged Parquet copy in the cluster's checkpoint
folder, refuse NULL or repeated keys, and rewrite only the partitions of the days involved.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.plans.tables import partition_days, path_exists
from revpulse.session import checkpoint_root

DATE_COL = "metric_date"


class KeyViolationError(ValueError):
    """Rows bound for a keyed table carry NULL or repeated keys."""


def _any_null(keys: Sequence[str]) -> F.Column:
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return null_key


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value that is NULL (in any key column) or held by several rows,
    with ``n_rows``; NULL keys group together. Empty means the rows may be written."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(_any_null(keys) | (F.col("n_rows") > 1))
            .select(*keys, F.col("n_rows").cast("bigint")))


def require_valid_keys(df: DataFrame, keys: Sequence[str], what: str = "rows") -> None:
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        raise KeyViolationError(f"refusing to write {what}: NULL or repeated keys {keys}: {bad}")


class StagedFrame:
    """Rows computed once and written to a scratch folder under the checkpoint root.

    Later steps (key check, day list, final write) read the staged copy instead of
    recomputing the plan, and the lineage to the sources is cut. The folder is made by
    this run and removed by it when the write is done.
    """

    def __init__(self, df: DataFrame, label: str):
        self.spark = df.sparkSession
        self.path = f"{checkpoint_root(self.spark)}/revpulse-stage-{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(self.path)
        self.df = self.spark.read.parquet(self.path)

    def close(self) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _write_partitions(df: DataFrame, path: str, partition_col: str = DATE_COL) -> None:
    """Dynamic overwrite of the partitions present in ``df``, one file per partition. The number of
    tasks is given, since Spark would join those with little data and write all files in turn."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(tasks, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def _clear_days(spark: SparkSession, path: str, schema_df: DataFrame, days: Iterable[dt.date]) -> None:
    """Empty whole day partitions: each day's folder is overwritten with an empty frame of
    the table's data columns, so the day reads as zero rows and other days are untouched."""
    data_cols = [c for c in schema_df.columns if c != DATE_COL]
    empty = spark.createDataFrame([], schema_df.select(*data_cols).schema).coalesce(1)
    for day in sorted(days):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{DATE_COL}={day.isoformat()}")


def _day_counts(staged: DataFrame, keys: Sequence[str], what: str) -> dict:
    """Rows per day of staged rows, refusing NULL or repeated keys, in one aggregation
    when the day is part of the key (as for every metric table)."""
    if DATE_COL not in keys:
        require_valid_keys(staged, keys, what)
        return {r[0]: r[1] for r in staged.groupBy(DATE_COL).agg(F.count(F.lit(1))).collect()}
    per_key = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    stats = (per_key.groupBy(DATE_COL)
             .agg(F.sum("n").alias("rows"), F.max("n").alias("max_n"),
                  F.count_if(_any_null(keys)).alias("null_keys"))
             .collect())
    bad = [r for r in stats if r["max_n"] > 1 or r["null_keys"] > 0 or r[DATE_COL] is None]
    if bad:
        raise KeyViolationError(f"refusing to write {what}: NULL or repeated keys {list(keys)} on days "
                                f"{[r[DATE_COL] for r in bad[:5]]}")
    return {r[DATE_COL]: r["rows"] for r in stats}


def replace_days(df: DataFrame, path: str, days: Iterable[dt.date], keys: Sequence[str],
                 audit_column: str = "updated_at", keep_copy: bool = False) -> dict:
    """Replace the given days of the table at ``path`` with ``df``'s rows.

    Rows dated outside ``days`` are refused. Days of ``days`` that get no rows are emptied.
    Returns the number of rows each replaced day now holds (0 for emptied days). Set ``keep_copy``
    when rows of ``df`` exist only in the days it replaces: a write that stops part way can then
    be completed by ``finish_interrupted_writes``. Writes that stopped earlier are finished first,
    so that none of them is repeated over these rows later.
    """
    spark = df.sparkSession
    days = set(days)
    finish_interrupted_writes(spark, path)
    stage = StagedFrame(df, "replace")
    try:
        staged = stage.df
        counts = _day_counts(staged, keys, path)
        present = set(counts)
        outside = present - days
        if outside:
            raise ValueError(f"rows dated outside the replaced days: {sorted(outside)[:5]}")
        stamped = staged.withColumn(audit_column, F.current_timestamp())
        if present or not path_exists(spark, path):
            (_write_through_copy if keep_copy else _write_partitions)(stamped, path)
        stale = (partition_days(spark, path) & days) - present
        _clear_days(spark, path, stamped, stale)
    finally:
        stage.close()
    return {d: counts.get(d, 0) for d in days}


PENDING, FINISHED = "_pending-", "_FINISHED"


def finish_interrupted_writes(spark: SparkSession, path: str, partition_col: str = DATE_COL) -> None:
    """Complete keyed writes that stopped after their merged rows were stored in the table's
    folder: an interrupted overwrite may have removed partitions that only this copy holds.
    Every write to the table calls this before it starts, so a copy never holds rows older than
    the partitions that it replaces. A copy is marked as finished and stays, since another run
    made it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    table = hadoop.Path(path)
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(table):
        return
    for status in sorted(fs.listStatus(table), key=lambda status: status.getModificationTime()):
        copy = status.getPath()
        if (copy.getName().startswith(PENDING) and fs.exists(hadoop.Path(copy, "_SUCCESS"))
                and not fs.exists(hadoop.Path(copy, FINISHED))):
            _write_partitions(spark.read.parquet(copy.toString()), path, partition_col)
            fs.create(hadoop.Path(copy, FINISHED)).close()


def _write_through_copy(df: DataFrame, path: str, partition_col: str = DATE_COL) -> None:
    """Overwrite the partitions present in ``df`` from a copy in the table's folder, which goes
    only when all of them are written."""
    pending = f"{path.rstrip('/')}/{PENDING}{uuid.uuid4().hex}"
    df.write.parquet(pending)
    _write_partitions(df.sparkSession.read.schema(df.schema).parquet(pending), path, partition_col)
    copy = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(pending)
    copy.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(copy, True)


def upsert(df: DataFrame, path: str, keys: Sequence[str], audit_column: str = "updated_at",
           partition_col: str = DATE_COL) -> None:
    """Write rows by key: new keys are added, matching keys overwritten (with a fresh audit
    time) and all other rows of the table kept as they are.

    The merged rows are stored beside the partitions before any partition is replaced, and
    go only when all are. A write that stops in between is finished by the next one."""
    spark = df.sparkSession
    finish_interrupted_writes(spark, path, partition_col)
    stage = StagedFrame(df.withColumn(audit_column, F.current_timestamp()), "upsert")
    try:
        new = stage.df
        require_valid_keys(new, keys, path)
        present = {r[0] for r in new.select(partition_col).distinct().collect()}
        if not present:
            return
        merged = new
        if path_exists(spark, path):
            # Read with the incoming schema: a table without data files yet reads as empty.
            old = spark.read.schema(new.schema).parquet(path).where(F.col(partition_col).isin(sorted(present)))
            kept = old.join(new.select(*keys), list(keys), "left_anti")
            merged = kept.unionByName(new.select(*old.columns))
        _write_through_copy(merged, path, partition_col)
    finally:
        stage.close()


def read_table(spark: SparkSession, path: str, drop: Sequence[str] = ("updated_at", "created_at")) -> DataFrame:
    df = spark.read.parquet(path)
    return df.drop(*[c for c in drop if c in df.columns])


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write a CSV folder: UTF-8, one header line, text unchanged (no trimming), fields with
    commas, quotes or line breaks quoted with inner quotes doubled, NULL as an empty field and
    timestamps as yyyy-MM-dd HH:mm:ss.SSSSSS. With ``order_by`` the part files, read in name
    order, hold the rows in that order (a range-partitioned sort, nothing gathered)."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    (df.write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""')
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder that ``export_csv`` wrote; quoted empty fields are empty text, others NULL."""
    empty = "\u0001empty"
    rows = (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "").option("emptyValue", empty)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .csv(path))
    return rows.select(*[F.when(F.col(c) != empty, F.col(c)).when(F.col(c) == empty, "").alias(c) if t == "string" else F.col(c)
                         for c, t in rows.dtypes])
