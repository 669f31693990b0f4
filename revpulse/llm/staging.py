"""Intermediate tables of the corpus jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revpulse.session import scratch_path


class Workspace:
    """A folder under the cluster's checkpoint location for one run's intermediate tables.

    ``stage`` writes a frame once and returns it read back, which cuts its lineage: a lost
    executor costs only the tasks that were running. Spark reads up to a whole row group at once,
    so tables with rows of several MB need few ``rows_at_once`` (any number unless given).
    ``drop`` removes a table made here.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = scratch_path(spark, label)
        self._made: list[tuple[DataFrame, str]] = []

    def stage(self, df: DataFrame, rows_at_once: int | None = None) -> DataFrame:
        path = f"{self.path}/{len(self._made)}"
        writer = df.write.option("parquet.block.row.count.limit", rows_at_once) if rows_at_once else df.write
        writer.parquet(path)
        read = self.spark.read.schema(df.schema).parquet(path)
        self._made.append((read, path))
        return read

    def drop(self, staged: DataFrame) -> None:
        """Remove the files of a frame returned by ``stage``; it must not be read again."""
        made = next(path for frame, path in self._made if frame is staged)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
