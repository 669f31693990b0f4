"""The CRM mirror: fixed schemas and a bundle of lazily scanned source tables.

Source times are wall-clock ``timestamp_ntz`` values; the run log's times are UTC instants.
No key or foreign key is enforced by the sources, so every operator states how it treats
NULL references, orphans and repeated rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DataType, DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, TimestampType)

# Declared column sets of the CRM mirror, one DDL string per table.
_DDL = {
    "reps": "rep_id BIGINT, rep_name STRING",
    "accounts": "account_id BIGINT, account_name STRING",
    "leads": ("lead_id BIGINT, rep_id BIGINT, account_id BIGINT, created_at TIMESTAMP_NTZ, "
              "status STRING, lead_source STRING, company STRING, modified_at TIMESTAMP_NTZ"),
    "activities": ("activity_id BIGINT, lead_id BIGINT, rep_id BIGINT, activity_ts TIMESTAMP_NTZ, "
                   "activity_type STRING, subject STRING, logged_at TIMESTAMP_NTZ"),
    "opportunities": ("opp_id BIGINT, lead_id BIGINT, account_id BIGINT, amount DECIMAL(14,2), "
                      "close_date DATE, stage STRING, stage_name STRING, modified_at TIMESTAMP_NTZ"),
    "interactions": "interaction_id BIGINT, lead_id BIGINT, interaction_ts TIMESTAMP_NTZ, channel STRING",
    "stage_history": "change_id BIGINT, lead_id BIGINT, changed_at TIMESTAMP_NTZ, stage_name STRING",
    "crm_export_records": "record_id BIGINT, object_type STRING, exported_at TIMESTAMP_NTZ, payload STRING",
    "opportunity_versions": ("version_id BIGINT, opp_id BIGINT, saved_at TIMESTAMP_NTZ, rep_id BIGINT, stage_name STRING, "
                             "amount DECIMAL(14,2), close_date DATE"),
    "refresh_runs": ("run_id BIGINT, metric_date DATE, table_name STRING, started_at TIMESTAMP, "
                     "finished_at TIMESTAMP, status STRING, message STRING"),
}

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "STRING": StringType(), "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(), "TIMESTAMP": TimestampType(), "DECIMAL(14,2)": DecimalType(14, 2),
}


def _schema(ddl: str) -> StructType:
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


CRM_SCHEMAS: dict[str, StructType] = {name: _schema(ddl) for name, ddl in _DDL.items()}

# Key column of each source table.
SOURCE_KEYS = {
    "reps": "rep_id",
    "accounts": "account_id",
    "leads": "lead_id",
    "activities": "activity_id",
    "opportunities": "opp_id",
    "interactions": "interaction_id",
    "stage_history": "change_id",
    "crm_export_records": "record_id",
    "opportunity_versions": "version_id",
    "refresh_runs": "run_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one CRM table from ``root`` with its declared schema (no inference)."""
    return spark.read.schema(CRM_SCHEMAS[name]).parquet(table_path(root, name))


class Crm:
    """Named source DataFrames. Scans are created on first use and are lazy."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no table {name!r} in this CRM bundle")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Crm":
        merged = dict(self._frames)
        merged.update(frames)
        return Crm(self.spark, self.root, merged)

    @property
    def reps(self) -> DataFrame:
        return self.table("reps")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def leads(self) -> DataFrame:
        return self.table("leads")

    @property
    def activities(self) -> DataFrame:
        return self.table("activities")

    @property
    def opportunities(self) -> DataFrame:
        return self.table("opportunities")

    @property
    def interactions(self) -> DataFrame:
        return self.table("interactions")

    @property
    def stage_history(self) -> DataFrame:
        return self.table("stage_history")

    @property
    def export_records(self) -> DataFrame:
        return self.table("crm_export_records")

    @property
    def opportunity_versions(self) -> DataFrame:
        return self.table("opportunity_versions")

    @property
    def refresh_runs(self) -> DataFrame:
        return self.table("refresh_runs")


def load_crm(spark: SparkSession, root: str) -> Crm:
    """The CRM mirror stored as one Parquet table per name under ``root``."""
    return Crm(spark, root)
