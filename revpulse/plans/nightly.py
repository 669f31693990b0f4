"""The nightly run: load export lines into the CRM mirror, then refresh the metric days they change.

A changed source row affects the days that it counted on before and those it counts on now, and
through joins some others: a lead's owner and creation time matter on the days its opportunities
close, an activity on the day its lead was created. Three tables describe all leads on every day
and are rewritten whole when a lead changes; each holds a few rows per day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.dates import resolve_range
from revpulse.operators.leads import first_touch_times
from revpulse.plans.first_touches import FirstTouches
from revpulse.plans.refresh import DAILY_TABLES, FIRST_TOUCHES, days_between, refresh_tables, table_path
from revpulse.session import checkpoint_root
from revpulse.sources.crm import SOURCE_KEYS, Crm, read_table
from revpulse.sources.exports import MAPPINGS, ingest_crm_exports, write_ingest

#: Columns of the loaded tables that the metrics read; other changes affect no day.
MEASURED = {
    "leads": ("lead_id", "rep_id", "created_at", "status", "lead_source"),
    "activities": ("activity_id", "lead_id", "rep_id", "activity_ts", "activity_type"),
    "opportunities": ("opp_id", "lead_id", "amount", "close_date", "stage_name"),
}


def updated_mirror(crm: Crm, path: str) -> Crm:
    """``crm`` with the tables that a load wrote to ``path``."""
    return crm.with_tables(**{t: read_table(crm.spark, path, t) for t in MEASURED})


def changed_rows(before: Crm, after: Crm, actions: DataFrame) -> dict[str, DataFrame]:
    """Per table, the old and new rows of loaded ids that differ in a column that metrics read."""
    checkpoint_root(before.spark)
    changed = {}
    for kind, (table, _, _) in MAPPINGS.items():
        ids = actions.where(F.col("object_type") == kind).select(F.col("id").alias(SOURCE_KEYS[table]))
        old, new = (c.table(table).join(ids, SOURCE_KEYS[table], "left_semi").select(*MEASURED[table]) for c in (before, after))
        changed[table] = old.exceptAll(new).unionByName(new.exceptAll(old)).checkpoint()
    return changed


def moved_touches(changed: dict[str, DataFrame], touches: DataFrame, after: Crm) -> DataFrame:
    """(lead_id, old, first_touch_at) of every lead with a changed activity; ``touches`` holds the
    first touches before the change."""
    ids = changed["activities"].where("lead_id IS NOT NULL").select("lead_id").distinct()
    now = first_touch_times(after.activities.join(ids, "lead_id", "left_semi"))
    return (ids.join(touches.withColumnRenamed("first_touch_at", "old"), "lead_id", "left")
            .join(now, "lead_id", "left"))


def affected_days(before: Crm, after: Crm, changed: dict[str, DataFrame], touches: DataFrame, moved: DataFrame,
                  start: dt.date, end: dt.date) -> dict[str, list[dt.date]]:
    """Per daily metric table, the days of the range whose rows the changed source rows can affect."""
    leads, activities, opportunities = (changed[t] for t in ("leads", "activities", "opportunities"))
    lead_ids = leads.where("lead_id IS NOT NULL").select("lead_id").distinct()
    moved = moved.where(~F.col("old").eqNullSafe(F.col("first_touch_at")))

    def both(table: str, ids: DataFrame) -> DataFrame:
        """Rows of these leads before and after the load."""
        return reduce(DataFrame.unionByName, [c.table(table).join(ids.select("lead_id"), "lead_id", "left_semi") for c in (before, after)])

    def days(rows: DataFrame, column: str) -> DataFrame:
        return rows.select(F.to_date(column).alias("day"))

    by_cause = {
        "created": days(leads, "created_at"),
        "acted": days(activities, "activity_ts"),
        "closed": days(opportunities, "close_date").unionByName(days(both("opportunities", lead_ids), "close_date")),
        # A lead that comes or goes is counted on, or missing from, the day of its first touch.
        "touched": days(touches.join(lead_ids, "lead_id", "left_semi"), "first_touch_at")
        .unionByName(days(moved, "old")).unionByName(days(moved, "first_touch_at")),
        "awaited": days(both("leads", moved), "created_at"),
    }
    named = [rows.select(F.lit(cause).alias("cause"), "day") for cause, rows in by_cause.items()]
    # At most one row per cause and day of the range comes to the driver.
    found = reduce(DataFrame.unionByName, named).where(F.col("day").between(F.lit(start), F.lit(end))).distinct().collect()
    causes = {
        "exec_funnel_daily": ("created", "closed", "touched", "awaited"),
        "rep_efficiency_daily": ("created", "acted", "closed"),
        "rep_daily_activity": ("acted",),
        "rep_daily_opportunities": ("closed",),
        "daily_lead_funnel": ("closed",),
    }
    out = {table: sorted({r.day for r in found if r.cause in causes.get(table, ())}) for table in DAILY_TABLES}
    every = days_between(start, end)
    if not leads.isEmpty():
        out.update(dict.fromkeys(("lead_stage_snapshot_daily", "daily_lead_funnel", "lead_status_snapshot"), every))
    elif not (activities.isEmpty() and opportunities.isEmpty()):
        out["lead_stage_snapshot_daily"] = every
    return out


def nightly_refresh(crm: Crm, mirror: str, metrics: str, start, end, records: DataFrame | None = None) -> Crm:
    """Load export lines and bring the daily metric tables under ``metrics`` up to date.

    The updated leads, activities and opportunities are written to ``mirror``, a folder other
    than the one ``crm`` reads, together with the lines that failed validation. The tables then
    equal a full backfill of the range over the updated mirror, if they equalled one over ``crm``
    before. A run that stops part way is repeated with the same arguments. Returns the updated
    mirror; loading the same lines into it again changes no row and refreshes no day.
    """
    s, e = resolve_range(start, end)
    if crm.root and crm.root.rstrip("/") == mirror.rstrip("/"):
        raise ValueError("the updated mirror needs a folder of its own")
    store = FirstTouches(crm.spark, table_path(metrics, FIRST_TOUCHES))
    touches = store.up_to_date(crm.activities)
    actions = write_ingest(ingest_crm_exports(crm, records), mirror)
    after = updated_mirror(crm, mirror)
    changed = changed_rows(crm, after, actions)
    moved = moved_touches(changed, touches, after).checkpoint()
    days_of = affected_days(crm, after, changed, touches, moved, s, e)
    store.correct(moved, after.activities)
    refresh_tables(after, metrics, days_of)
    return after
