"""Erasing leads that were deleted in the CRM from the mirror and from the raw export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.session import checkpoint_root
from revpulse.sources.crm import Crm, read_table, table_path
from revpulse.sources.exports import latest_versions

# Tables that describe leads lose their rows. Others keep them for the totals, without these columns.
DESCRIBING = ("leads", "stage_history")
CLEARED = {"activities": ("lead_id", "subject"), "opportunities": ("lead_id",), "interactions": ("lead_id",)}


def deleted_leads(records: DataFrame) -> DataFrame:
    """``lead_id`` of every lead whose latest valid export line deletes it."""
    return latest_versions(records).where("object = 'Lead' AND is_deleted").select(F.col("id").alias("lead_id"))


def without_leads(rows: DataFrame, erased: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``columns`` set to NULL where their lead is in ``erased``; nothing else changes."""
    marked = rows.join(erased.select(F.col("lead_id").alias("_erased")), F.col("lead_id") == F.col("_erased"), "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])


def lines_without_leads(records: DataFrame, erased: DataFrame) -> DataFrame:
    """Export lines, valid or not, whose payload holds no erased id as a whole run of digits."""
    numbers = F.array_distinct(F.regexp_extract_all("payload", F.lit("[0-9]+"), F.lit(0)))
    naming = (records.select("record_id", F.explode(numbers).alias("number"))
              .join(erased.select(F.col("lead_id").cast("string").alias("number")), "number", "left_semi"))
    return records.join(naming.select("record_id"), "record_id", "left_anti").select(*records.columns)


def erase_deleted_leads(crm: Crm, out: str) -> DataFrame:
    """Write copies of six tables under ``out`` in which no deleted lead's id is left, and count the changes.

    ``out`` is another folder than the mirror's, which stays as it is until the copies take its
    place. Leads and their status history are deleted; activities, opportunities and interactions
    stay, so company totals hold, but lose the lead's id, and activities their subject. Export lines
    that name the lead go too, or the next load would bring it back. Record ids are unique.
    """
    if crm.root and crm.root.rstrip("/") == out.rstrip("/"):
        raise ValueError("the cleaned copies need a folder of their own")
    spark = crm.spark
    checkpoint_root(spark)
    erased = deleted_leads(crm.export_records).checkpoint()
    cleaned = {t: crm.table(t).join(erased, "lead_id", "left_anti").select(*crm.table(t).columns) for t in DESCRIBING}
    cleaned |= {t: without_leads(crm.table(t), erased, columns) for t, columns in CLEARED.items()}
    cleaned["crm_export_records"] = lines_without_leads(crm.export_records, erased)

    counts = []
    for name, rows in cleaned.items():
        rows.write.mode("overwrite").parquet(table_path(out, name))
        linked = F.count("lead_id") if name in CLEARED else F.lit(0)
        before, after = (t.agg(F.count(F.lit(1)).alias("n"), linked.alias("linked")).first()
                         for t in (crm.table(name), read_table(spark, out, name)))
        counts.append((name, before.n - after.n, before.linked - after.linked, after.n))
    return spark.createDataFrame(counts, "table_name string, rows_deleted bigint, rows_cleared bigint, rows_left bigint")
