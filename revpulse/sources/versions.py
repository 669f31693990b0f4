"""Every known version of each lead, from the mirror and the raw export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.history import with_last_stated, with_next, with_previous
from revpulse.sources.exports import MAPPINGS, judged_lines

FIELDS = ("rep_id", "status", "lead_source", "company")
ORDER = ("valid_from", "is_line", "record_id")


def lead_version_history(leads: DataFrame, records: DataFrame) -> DataFrame:
    """One row per lead and validity period, with its owner, status, source and company then.

    Versions are the lead's mirror row, dated ``modified_at``, and its valid export lines, dated
    ``SystemModstamp``. A field that a line leaves out, or an owner id that is no integer, keeps
    its earlier value; one sent as null is NULL. Of versions with one date the last counts (the
    mirror row comes before lines, lines go by record_id), and equal neighbours are one period.
    ``valid_to`` is NULL for the last. Rows that share a lead_id in the mirror are copies.
    """
    def stated(value) -> F.Column:
        return F.struct(value.alias("value"))

    mirrored = leads.dropDuplicates(["lead_id"]).select(
        "lead_id", F.col("modified_at").alias("valid_from"), F.lit(0).alias("is_line"), F.lit(None).cast("bigint").alias("record_id"),
        *[stated(F.col(c)).alias(c) for c in FIELDS], F.lit(False).alias("is_deleted"))
    names = MAPPINGS["Lead"][2]

    def sent(column: str) -> F.Column:
        value = F.col(f"j.{names[column]}")
        return F.when(value.isNotNull() | F.array_contains("cleared", names[column]), stated(value))

    lines = judged_lines(records).where("reason IS NULL AND object = 'Lead'").select(
        F.col("j.Id").alias("lead_id"), F.col("modstamp").alias("valid_from"), F.lit(1).alias("is_line"), "record_id",
        *[sent(c).alias(c) for c in FIELDS], F.coalesce("j.IsDeleted", F.lit(False)).alias("is_deleted"))
    versions = mirrored.unionByName(lines).withColumn("day", F.to_date("valid_from"))
    versions = with_last_stated(versions, "lead_id", "day", ORDER, FIELDS)
    state = F.struct(*[F.col(f"{c}.value").alias(c) for c in FIELDS], "is_deleted")
    last = versions.groupBy("lead_id", "day", "valid_from").agg(F.max_by(state, F.struct("is_line", "record_id")).alias("state"))
    changes = with_previous(last, "lead_id", "day", ["valid_from"], "state", "before").where(
        F.col("before").isNull() | (F.col("before") != F.col("state"))).drop("before")
    return with_next(changes, "lead_id", "day", ["valid_from"], "valid_from", "valid_to").select(
        "lead_id", "valid_from", "valid_to", "state.*")
