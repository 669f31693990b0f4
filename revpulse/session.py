"""Spark session defaults and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the metric jobs rely on: UTC wall-clock days, ANSI arithmetic (overflow and
# division by zero raise instead of wrapping), adaptive execution for skew and small
# partitions, and dynamic partition overwrite so writes replace only the days they carry.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "revpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint dir). Only
    when neither is set in a local session, a fresh local folder is created and registered.
    On a cluster that would be another disk for every machine, so it raises instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="revpulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/revpulse-{label}-{uuid.uuid4().hex[:12]}"
