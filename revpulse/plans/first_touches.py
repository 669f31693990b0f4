"""First touches kept between refreshes, so that a daily run reads only newly logged activities.

The folder holds one load of (lead_id, first_touch_at) rows per update and the list of finished
loads. A lead's latest load states its first touch; NULL means that it has none any more. Each
list entry also records how far the activities were read: the latest ``logged_at`` and the number
of rows up to it. When that number no longer agrees, rows were changed or removed since, and all
first touches are computed anew. Activities edited in place without a new ``logged_at`` are not
noticed; delete the folder to start afresh.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from revpulse.operators.leads import first_touch_times
from revpulse.plans.tables import path_exists

LOADS_SCHEMA = "load string, seq int, base int, upto timestamp_ntz, n_rows bigint"
TOUCHES_SCHEMA = "lead_id bigint, first_touch_at timestamp_ntz, seq int, load string"
#: Loads read together before the next one rewrites all first touches as one.
MOST_LOADS = 60


class FirstTouches:
    """The first touches stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _loads(self) -> list[Row]:
        """Finished loads that still count, oldest first: a full one and those after it."""
        path = f"{self.path}/loads"
        if not path_exists(self.spark, path):
            return []
        rows = sorted(self.spark.read.schema(LOADS_SCHEMA).parquet(path).collect(), key=lambda r: r.seq)
        return [r for r in rows if r.seq >= rows[-1].base]

    def stored(self, loads: list[Row] | None = None) -> DataFrame:
        """(lead_id, first_touch_at) of every touched lead as of the last load."""
        ids = [r.load for r in (self._loads() if loads is None else loads)]
        rows = self.spark.read.schema(TOUCHES_SCHEMA).parquet(f"{self.path}/touches").where(F.col("load").isin(ids))
        if len(ids) > 1:
            rows = rows.groupBy("lead_id").agg(F.max_by("first_touch_at", "seq").alias("first_touch_at"))
        return rows.where("first_touch_at IS NOT NULL").select("lead_id", "first_touch_at")

    def _append(self, touches: DataFrame, loads: list[Row], full: bool, upto, n_rows: int) -> None:
        load, seq = uuid.uuid4().hex, loads[-1].seq + 1 if loads else 0
        touches.select("lead_id", "first_touch_at", F.lit(seq).alias("seq")).write.parquet(f"{self.path}/touches/load={load}")
        entry = [(load, seq, seq if full else loads[-1].base, upto, n_rows)]
        self.spark.createDataFrame(entry, LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/loads")

    def up_to_date(self, activities: DataFrame) -> DataFrame:
        """Take in what was logged since the last load, then return all first touches."""
        loads = self._loads()
        n_rows = activities.count()  # answered by the files' row counts
        if loads and loads[-1].upto is not None:
            last = loads[-1]
            new = activities.where(F.col("logged_at") > F.lit(last.upto.isoformat(sep=" ")).cast("timestamp_ntz"))
            upto, n_new = new.agg(F.max("logged_at"), F.count(F.lit(1))).first()
            if n_rows - n_new == last.n_rows:
                if n_new:
                    found = first_touch_times(new)
                    known = self.stored(loads)
                    full = len(loads) >= MOST_LOADS
                    earlier = known if full else known.join(found.select("lead_id"), "lead_id", "left_semi")
                    merged = found.unionByName(earlier).groupBy("lead_id").agg(F.min("first_touch_at").alias("first_touch_at"))
                    self._append(merged, loads, full, upto, n_rows)
                return self.stored()
        self._append(first_touch_times(activities), loads, True, activities.agg(F.max("logged_at")).first()[0], n_rows)
        return self.stored()

    def correct(self, touches: DataFrame, activities: DataFrame) -> None:
        """Store the first touches of leads whose activities changed (NULL where none is left);
        ``activities`` are all activities after the change. Without an earlier load, does nothing."""
        loads = self._loads()
        if loads:
            self._append(touches, loads, False, activities.agg(F.max("logged_at")).first()[0], activities.count())
