"""Comparing two sets of metric tables, as before one system takes over from another."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.plans.refresh import DAILY_TABLES, table_path
from revpulse.plans.tables import METRIC_TABLES, read_metric_table


def matched_rows(spark: SparkSession, table: str, old_root: str, new_root: str) -> DataFrame:
    """Rows of both sets side by side: ``metric_date``, ``row_key`` (JSON), ``old`` and ``new`` (NULL where absent)
    and ``differing``, the columns of a row in both sets whose values differ, or all columns of one in a single set."""
    declared = METRIC_TABLES[table]
    values = [c for c, _ in declared.columns if c not in declared.keys]

    def side(root: str, name: str) -> DataFrame:
        return read_metric_table(spark, table, table_path(root, table)).select(*declared.keys, F.struct(*values).alias(name))

    rows = side(old_root, "old").join(side(new_root, "new"), list(declared.keys), "full")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"old.{c}").cast("string").alias("old_value"),
                               F.col(f"new.{c}").cast("string").alias("new_value"),
                               (both & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))).alias("equal")) for c in values])
    return rows.select(F.lit(table).alias("table_name"), "metric_date", F.to_json(F.struct(*declared.keys)).alias("row_key"),
                       F.col("old").isNotNull().alias("in_old"), F.col("new").isNotNull().alias("in_new"),
                       F.filter(cells, lambda c: ~c.equal).alias("differing"))


def compare_metric_tables(spark: SparkSession, old_root: str, new_root: str, out: str,
                          tables: Sequence[str] = tuple(DAILY_TABLES)) -> DataFrame:
    """Write every value that differs between two sets of metric tables to ``out``; return counts per table and day.

    Rows are matched by their table's key, audit times are left aside, and two NULLs are equal. Values
    are compared in their declared types and written as text, with ``in_old`` and ``in_new``
    to tell a changed row from one that the other set lacks. Both sets are only read.
    """
    rows = reduce(DataFrame.unionByName, [matched_rows(spark, t, old_root, new_root) for t in tables])
    (rows.select("table_name", "metric_date", "row_key", "in_old", "in_new", F.explode("differing").alias("cell"))
     .select("table_name", "metric_date", "row_key", "in_old", "in_new", "cell.column", "cell.old_value", "cell.new_value")
     .write.mode("overwrite").parquet(out))
    old, new = F.col("in_old"), F.col("in_new")
    return rows.groupBy("table_name", "metric_date").agg(
        F.count_if(old).alias("rows_old"), F.count_if(new).alias("rows_new"), F.count_if(old & ~new).alias("only_old"),
        F.count_if(new & ~old).alias("only_new"), F.count_if(old & new & (F.size("differing") > 0)).alias("changed"))
