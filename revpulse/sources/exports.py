"""Raw CRM JSON export lines: validation, quarantine, latest version per id, and merge.

Every line is judged on its own (re-sent copies included). Valid lines are parsed with a
declared schema; per (object, Id) the line with the latest SystemModstamp wins, ties going
to the larger record_id. ``max_by`` merges map-side, so an id re-sent many times costs one
row per task before the shuffle. A winning delete removes the id from its mirror table;
otherwise the id's rows become one row built from the payload. Fields that are absent or
hold no readable value keep their old values; a JSON null clears them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.session import checkpoint_root
from revpulse.sources.crm import CRM_SCHEMAS, Crm

# Accepted object types (matched trimmed, ignoring case) and their canonical names.
OBJECT_TYPES = {"lead": "Lead", "opportunity": "Opportunity", "task": "Task"}

# Quarantine reasons, in the order the checks run.
REASONS = ("bad_object", "bad_json", "missing_id", "bad_id", "bad_modstamp")

PAYLOAD_SCHEMA = (
    "Id BIGINT, OwnerId BIGINT, WhoId BIGINT, LeadId BIGINT, CreatedDate STRING, ActivityDate STRING, "
    "SystemModstamp STRING, Status STRING, LeadSource STRING, Company STRING, IsDeleted BOOLEAN, "
    "Amount DECIMAL(14,2), CloseDate STRING, StageName STRING, Type STRING, Subject STRING"
)

ISO_8601 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Mirror table, its key and the payload field feeding each column, per object type.
MAPPINGS = {
    "Lead": ("leads", "lead_id", {
        "rep_id": "OwnerId", "created_at": "CreatedDate", "status": "Status", "lead_source": "LeadSource",
        "company": "Company", "modified_at": "SystemModstamp"}),
    "Opportunity": ("opportunities", "opp_id", {
        "lead_id": "LeadId", "amount": "Amount", "close_date": "CloseDate", "stage_name": "StageName",
        "modified_at": "SystemModstamp"}),
    "Task": ("activities", "activity_id", {
        "lead_id": "WhoId", "rep_id": "OwnerId", "activity_ts": "ActivityDate", "activity_type": "Type",
        "subject": "Subject", "logged_at": "SystemModstamp"}),
}


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Export records delivered as JSON-lines files (one object per line with record_id,
    object_type, exported_at and payload, the payload kept as raw text so it is validated
    like any other line). The declared schema is used; nothing is inferred."""
    return (spark.read.schema(CRM_SCHEMAS["crm_export_records"])
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(path))


def utc_wall_clock(text: Column, session_tz: str) -> Column:
    """An ISO-8601 instant as its UTC wall-clock ``timestamp_ntz``; NULL when unparseable."""
    instant = F.try_to_timestamp(text)
    return F.to_utc_timestamp(instant, session_tz).cast("timestamp_ntz")


def _canonical_object(col: Column) -> Column:
    key = F.lower(F.trim(col))
    expr = None
    for raw, canon in OBJECT_TYPES.items():
        expr = F.when(key == raw, F.lit(canon)) if expr is None else expr.when(key == raw, F.lit(canon))
    return expr


def judged_lines(records: DataFrame) -> DataFrame:
    """Every export line with its canonical object, parsed payload, the fields that are JSON
    null, and the first failed check (NULL when valid)."""
    session_tz = records.sparkSession.conf.get("spark.sql.session.timeZone")
    p = F.col("payload")
    keys = F.json_object_keys(p)
    stamp_text = F.get_json_object(p, "$.SystemModstamp")
    stamp = utc_wall_clock(stamp_text, session_tz)
    # JSON functions ignore what follows the first value. Text after the object shows when the
    # payload is put into an array (which then has more elements or breaks) and into an object.
    alone = ((F.json_array_length(F.concat(F.lit("["), p, F.lit("]"))) == 1)
             & (F.array_size(F.json_object_keys(F.concat(F.lit('{"v":'), p, F.lit("}")))) == 1))
    is_object = keys.isNotNull() & alone
    reason = (F.when(_canonical_object(F.col("object_type")).isNull(), F.lit("bad_object"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("bad_json"))
              .when(F.get_json_object(p, "$.Id").isNull(), F.lit("missing_id"))
              .when(F.from_json(p, "Id BIGINT")["Id"].isNull(), F.lit("bad_id"))
              .when(stamp_text.isNull() | ~stamp_text.rlike(ISO_8601) | stamp.isNull(), F.lit("bad_modstamp")))
    cleared = F.map_keys(F.map_filter(F.from_json(p, "map<string,string>"), lambda _, v: v.isNull()))
    return records.select(
        "record_id", "object_type", "exported_at", "payload",
        _canonical_object(F.col("object_type")).alias("object"),
        F.from_json(p, PAYLOAD_SCHEMA).alias("j"), cleared.alias("cleared"), stamp.alias("modstamp"),
        reason.alias("reason"))


def quarantined_export_records(records: DataFrame) -> DataFrame:
    """Lines failing validation with the first reason; object_type as stored."""
    return (judged_lines(records).where(F.col("reason").isNotNull())
            .select("record_id", "object_type", "reason"))


def latest_versions(records: DataFrame) -> DataFrame:
    """The winning valid line per (object, Id): latest SystemModstamp, then record_id."""
    valid = judged_lines(records).where(F.col("reason").isNull())
    return (valid.groupBy("object", F.col("j.Id").alias("id"))
            .agg(F.max_by(F.struct("record_id", "j", "cleared", "modstamp"),
                          F.struct("modstamp", "record_id")).alias("w"))
            .select("object", "id", "w.record_id", "w.j", "w.cleared", "w.modstamp",
                    F.coalesce(F.col("w.j.IsDeleted"), F.lit(False)).alias("is_deleted")))


@dataclass
class IngestResult:
    actions: DataFrame
    tables: dict[str, DataFrame]
    quarantine: DataFrame


def field_value(field: str, old: Column, session_tz: str) -> Column:
    """A winning line's value of ``field``, or ``old`` where the line doesn't state one."""
    value = F.col(f"j.{field}")
    if field in ("CreatedDate", "ActivityDate"):
        value = utc_wall_clock(value, session_tz)
    elif field == "SystemModstamp":
        value = F.col("modstamp")
    elif field == "CloseDate":
        value = F.try_to_date(value)
    return F.coalesce(value, F.when(~F.array_contains("cleared", field), old))


def merge_object(mirror: DataFrame, winners: DataFrame, key: str, mapping: dict[str, str],
                 session_tz: str) -> tuple[DataFrame, DataFrame]:
    """Apply one object's winning versions to its mirror table; return (table, actions)."""
    cols = mirror.columns
    w = winners.withColumnRenamed("id", key)
    touched = mirror.join(w.select(key), key, "left_semi")
    existing = touched.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*[c for c in cols if c != key])).alias("old"))
    actions = (w.join(existing.select(key, F.lit(True).alias("existed")), key, "left")
               .select(F.col("object").alias("object_type"), F.col(key).alias("id"), "record_id",
                       F.when(F.col("is_deleted"), F.lit("delete"))
                       .when(F.col("existed"), F.lit("update")).otherwise(F.lit("insert")).alias("action")))
    upserts = w.where(~F.col("is_deleted")).join(existing, key, "left")
    built = []
    for c in cols:
        if c == key:
            built.append(F.col(key))
        elif c in mapping:
            built.append(field_value(mapping[c], F.col(f"old.{c}"), session_tz).cast(mirror.schema[c].dataType).alias(c))
        else:
            built.append(F.col(f"old.{c}").alias(c))
    kept = mirror.join(w.select(key), key, "left_anti")
    return kept.unionByName(upserts.select(*built)), actions


def ingest_crm_exports(crm: Crm, records: DataFrame | None = None) -> IngestResult:
    """Validate, pick the latest version per id and merge into leads, opportunities and
    activities. The mirror frames are only read; the result frames are new tables. The winning
    lines are worked out once and kept in the checkpoint folder for all three."""
    records = records if records is not None else crm.export_records
    session_tz = crm.spark.conf.get("spark.sql.session.timeZone")
    checkpoint_root(crm.spark)
    winners = latest_versions(records).checkpoint()
    tables, actions = {}, []
    for obj, (table, key, mapping) in MAPPINGS.items():
        merged, act = merge_object(crm.table(table), winners.where(F.col("object") == obj), key, mapping, session_tz)
        tables[table] = merged
        actions.append(act)
    all_actions = actions[0].unionByName(actions[1]).unionByName(actions[2])
    quarantine = judged_lines(records).where(F.col("reason").isNotNull()).select(
        "record_id", "object_type", "reason", "payload")
    return IngestResult(all_actions, tables, quarantine)


def write_ingest(result: IngestResult, out: str) -> DataFrame:
    """Write the merged tables and the quarantine under ``out``; return the actions."""
    base = out.rstrip("/")
    for name, df in result.tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    result.quarantine.write.mode("overwrite").parquet(f"{base}/quarantine.parquet")
    result.actions.write.mode("overwrite").parquet(f"{base}/ingest_actions.parquet")
    return result.actions.sparkSession.read.parquet(f"{base}/ingest_actions.parquet")
