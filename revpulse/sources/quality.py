"""Data-quality checks on the CRM mirror, run before metrics.

Every check is an aggregation per table (partial aggregation first), stacked into one
small report; nothing is collected row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revpulse.functions.text import is_lost, is_won, normalized
from revpulse.sources.crm import SOURCE_KEYS, Crm

# References between CRM tables: (table, column, target table, target column).
REFERENCES = (
    ("activities", "lead_id", "leads", "lead_id"),
    ("opportunities", "lead_id", "leads", "lead_id"),
    ("interactions", "lead_id", "leads", "lead_id"),
    ("stage_history", "lead_id", "leads", "lead_id"),
    ("activities", "rep_id", "reps", "rep_id"),
    ("leads", "rep_id", "reps", "rep_id"),
    ("leads", "account_id", "accounts", "account_id"),
    ("opportunities", "account_id", "accounts", "account_id"),
)

# Coded text columns whose spellings the metrics normalise.
CODED_COLUMNS = (
    ("leads", "status"), ("leads", "lead_source"), ("activities", "activity_type"),
    ("opportunities", "stage_name"), ("interactions", "channel"), ("stage_history", "stage_name"),
)

PROFILED_TABLES = ("reps", "accounts", "leads", "activities", "opportunities", "interactions",
                   "stage_history", "crm_export_records", "refresh_runs")

# Blank means empty or only white space, Unicode space separators included.
BLANK_PATTERN = r"^[\t\n\x0B\f\r \p{Z}]*$"


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def crm_orphan_report(crm: Crm) -> DataFrame:
    """Per reference: referring rows, NULL references and references to no target row."""
    parts = []
    for table, column, target, target_col in REFERENCES:
        ids = (crm.table(target).where(F.col(target_col).isNotNull())
               .select(F.col(target_col).alias("_ref")).distinct().withColumn("_found", F.lit(True)))
        # One row for each value: a reference that is mostly NULL is one row of the join.
        src = crm.table(table).groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        n = F.col("_n")
        agg = (src.join(ids, "_ref", "left")
               .agg(F.coalesce(F.sum(n), F.lit(0)).alias("n_rows"),
                    F.coalesce(F.sum(F.when(F.col("_ref").isNull(), n)), F.lit(0)).alias("null_refs"),
                    F.coalesce(F.sum(F.when(F.col("_ref").isNotNull() & F.col("_found").isNull(), n)), F.lit(0)).alias("orphan_refs")))
        parts.append(agg.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                F.col("n_rows").cast("bigint"), F.col("null_refs").cast("bigint"),
                                F.col("orphan_refs").cast("bigint")))
    return _union(parts)


def crm_null_profile(crm: Crm, tables=PROFILED_TABLES) -> DataFrame:
    """Rows, NULLs and (for text) blank values of every column of every table, one pass per table."""
    parts = []
    for table in tables:
        df = crm.table(table)
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
            if isinstance(f.dataType, StringType):
                aggs.append(F.count_if(F.col(f.name).rlike(BLANK_PATTERN)).alias(f"b__{f.name}"))
        wide = df.agg(*aggs)
        rows = []
        for f in df.schema.fields:
            blank = (F.col(f"b__{f.name}") if isinstance(f.dataType, StringType) else F.lit(None))
            rows.append(F.struct(F.lit(f.name).alias("column_name"),
                                 F.col(f"n__{f.name}").cast("bigint").alias("n_nulls"),
                                 blank.cast("bigint").alias("n_blank")))
        parts.append(wide.select(F.lit(table).alias("table_name"), F.col("__rows").cast("bigint").alias("n_rows"),
                                 F.explode(F.array(*rows)).alias("c"))
                     .select("table_name", "c.column_name", "n_rows", "c.n_nulls", "c.n_blank"))
    return _union(parts)


def crm_vocabulary_audit(crm: Crm, columns=CODED_COLUMNS) -> DataFrame:
    """Every raw spelling of the coded columns with its count, its normalised form and,
    for opportunity stage names, the won and lost flags the metrics derive from it."""
    parts = []
    for table, column in columns:
        counts = crm.table(table).groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        flagged = table == "opportunities" and column == "stage_name"
        parts.append(counts.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value",
            F.col("n_rows").cast("bigint"), normalized("raw_value").alias("normalized"),
            (is_won("raw_value") if flagged else F.lit(None).cast("boolean")).alias("is_won"),
            (is_lost("raw_value") if flagged else F.lit(None).cast("boolean")).alias("is_lost")))
    return _union(parts)


SOURCE_KEY_TABLES = ("reps", "accounts", "leads", "activities", "opportunities", "interactions", "stage_history")


def source_key_violations(crm: Crm, tables=SOURCE_KEY_TABLES) -> DataFrame:
    """Key values that are NULL or held by two or more rows, and whether those rows are
    identical in every column (NULLs equal).

    Keys are counted first with partial aggregation; only rows of violating keys are then
    grouped on all their columns, so wide text never shuffles for clean keys."""
    parts = []
    for table in tables:
        key = SOURCE_KEYS[table]
        df = crm.table(table)
        bad = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col(key).isNull() | (F.col("n") > 1)).select(key))
        rows = df.join(bad, df[key].eqNullSafe(bad[key]), "left_semi")
        variants = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = variants.groupBy(key).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("variants"))
        parts.append(per_key.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                                    F.col("n_rows").cast("bigint"), (F.col("variants") == 1).alias("identical")))
    return _union(parts)


# Tables cleaned of reloaded copies: (table, key, version column kept latest).
DEDUP_TABLES = (("leads", "lead_id", "modified_at"), ("activities", "activity_id", "logged_at"),
                ("opportunities", "opp_id", "modified_at"), ("stage_history", "change_id", "changed_at"))


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key value: the row with the latest ``version`` (any one on ties; a missing
    version is the oldest).

    Few keys repeat. They are found by counting keys alone, and only their rows are reduced;
    the others pass as they are. ``max_by`` merges map-side, so a key held by a large share of
    the rows is reduced before the shuffle."""
    cols = df.columns
    repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key")
    same = F.col(key).eqNullSafe(F.col("_key"))
    latest = (df.join(repeated, same, "left_semi").groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.struct(version)).alias("_row"))
              .select(*[F.col("_row")[c].alias(c) for c in cols]))
    return df.join(repeated, same, "left_anti").unionByName(latest)


def deduplicate_crm_mirror(crm: Crm, out: str, tables=DEDUP_TABLES) -> DataFrame:
    """Write each table with one row per key under ``out`` and report rows before and after.

    The sources are only read. The report is a lazy stack of counts over the source and the
    written copy."""
    parts = []
    for table, key, version in tables:
        path = f"{out.rstrip('/')}/{table}"
        latest_per_key(crm.table(table), key, version).write.mode("overwrite").parquet(path)
        before = crm.table(table).select(F.lit(1).alias("b"), F.lit(0).alias("a"))
        after = crm.spark.read.parquet(path).select(F.lit(0).alias("b"), F.lit(1).alias("a"))
        parts.append(before.unionByName(after)
                     .agg(F.sum("b").cast("bigint").alias("rows_before"), F.sum("a").cast("bigint").alias("rows_after"))
                     .select(F.lit(table).alias("table_name"), "rows_before", "rows_after"))
    return _union(parts)
