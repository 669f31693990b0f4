"""Ready-to-run jobs over a CRM mirror folder: ``job(spark, root) -> DataFrame``.

``root`` holds one Parquet table per CRM source (``leads.parquet``, ``activities.parquet`` ...).
Range jobs default to the mirror's reporting window, 2025-01-01 to 2026-06-30; daily
refreshes follow the calendar. Jobs that write tables take an ``out``
folder; without one they write under a fresh folder in the session's checkpoint location
and return what they read back (audit times dropped where the result must be stable).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revpulse.operators import (accounts, alerts, approx, channels, cohorts, deals, forecast, funnel, leads as lead_ops, propensity,
                                reps as rep_ops, restatements, stages)
from revpulse.plans import dimensions, refresh, sinks
from revpulse.plans.tables import METRIC_TABLES, conform, create_if_absent, read_metric_table
from revpulse.session import scratch_path
from revpulse.sources import erasure, quality, versions
from revpulse.sources.crm import Crm, load_crm

WINDOW_START = dt.date(2025, 1, 1)
WINDOW_END = dt.date(2026, 6, 30)
LATE_LOAD_CUTOFF = dt.datetime(2026, 6, 1)


def _crm(spark: SparkSession, root: str) -> Crm:
    return load_crm(spark, root)


# ---- company funnel -------------------------------------------------------------------

def exec_funnel_daily(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Company funnel per day: leads created and engaged, opportunities by close day, wins,
    losses, pipeline, revenue, conversion ratio and velocities."""
    c = _crm(spark, root)
    return funnel.exec_funnel_daily(c.leads, c.activities, c.opportunities, start, end)


def exec_funnel_range_totals(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """The company funnel over the whole range in one row, with pooled ratio and means."""
    c = _crm(spark, root)
    return funnel.exec_funnel_range_totals(c.leads, c.activities, c.opportunities, start, end)


def daily_lead_metrics(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """One zero-filled row per day: new, qualified and disqualified leads, meetings,
    opportunities, wins, losses and won revenue."""
    c = _crm(spark, root)
    return funnel.daily_lead_metrics(c.leads, c.activities, c.opportunities, start, end)


def daily_lead_funnel(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Per day and lead-source label: leads to date, new and qualified leads, and opportunities closing."""
    c = _crm(spark, root)
    return funnel.daily_lead_funnel(c.leads, c.opportunities, start, end)


def first_touch_latency_by_source(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Leads created per day and source, how many were touched, and the exact mean days to first touch."""
    c = _crm(spark, root)
    return funnel.first_touch_latency_by_source(c.leads, c.activities, start, end)


def first_touch_latency_by_rep(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Leads created per day and owning rep (-1 when unknown), touched count and mean days to first touch."""
    c = _crm(spark, root)
    return funnel.first_touch_latency_by_rep(c.leads, c.activities, c.reps, start, end)


# ---- leads ------------------------------------------------------------------------------

def first_touch(spark, root) -> DataFrame:
    """Each distinct lead with its earliest timed activity over all history."""
    c = _crm(spark, root)
    return lead_ops.first_touch(c.leads, c.activities)


def lead_stages(spark, root) -> DataFrame:
    """Each distinct lead classified as Unengaged, Engaged or Converted to Opportunity."""
    c = _crm(spark, root)
    return lead_ops.lead_stages(c.leads, c.activities, c.opportunities)


def lead_stage_snapshot_daily(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Lead rows per derived stage as the data stands now, stamped on every day of the range."""
    c = _crm(spark, root)
    return lead_ops.lead_stage_snapshot_daily(c.leads, c.activities, c.opportunities, start, end)


def lead_stage_snapshot_as_of(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Lead rows per derived stage as they stood at the end of each day."""
    c = _crm(spark, root)
    return lead_ops.lead_stage_snapshot_as_of(c.leads, c.activities, c.opportunities, start, end)


def lead_status_snapshot(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Lead rows per current status label on each day, with their mean age in whole days."""
    c = _crm(spark, root)
    return lead_ops.lead_status_snapshot(c.leads, start, end)


def lead_interaction_counts(spark, root) -> DataFrame:
    """Every lead with its creation time, owner's name and interaction count, ordered by lead."""
    c = _crm(spark, root)
    return lead_ops.lead_interaction_counts(c.leads, c.reps, c.interactions)


def rep_interaction_totals(spark, root) -> DataFrame:
    """Per owning rep (or Unassigned): leads owned, their interactions and interactions per lead."""
    c = _crm(spark, root)
    return lead_ops.rep_interaction_totals(c.leads, c.reps, c.interactions)


def converted_without_touch(spark, root) -> DataFrame:
    """Leads with opportunities but no timed activity, with owner, opportunity count and pipeline."""
    c = _crm(spark, root)
    return lead_ops.converted_without_touch(c.leads, c.activities, c.opportunities)


def lead_source_conversion(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """For leads created in the range, per source: shares that reached and that won an opportunity."""
    c = _crm(spark, root)
    return lead_ops.lead_source_conversion(c.leads, c.opportunities, start, end)


# ---- reps -------------------------------------------------------------------------------

def attributed_opportunities(spark, root) -> DataFrame:
    """Opportunity and lead-row pairs, credited to the lead owner and flagged won or lost."""
    c = _crm(spark, root)
    return rep_ops.attributed_opportunities(c.opportunities, c.leads)


def rep_efficiency_daily(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Per rep and day: touches, leads created, credited opportunities, pipeline, revenue and
    touches per opportunity."""
    c = _crm(spark, root)
    return rep_ops.rep_efficiency_daily(c.reps, c.leads, c.activities, c.opportunities, start, end)


def rep_efficiency_range_totals(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Per rep over the range: summed efficiency measures and pooled touches per opportunity."""
    c = _crm(spark, root)
    return rep_ops.rep_efficiency_range_totals(c.reps, c.leads, c.activities, c.opportunities, start, end)


def rep_daily_activity(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Calls, emails, meetings and all activities per rep and day, unknown reps as Unassigned."""
    c = _crm(spark, root)
    return rep_ops.rep_daily_activity(c.activities, c.reps, start, end)


def rep_daily_opportunities(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Opportunities, pipeline, wins and won revenue per owning rep and close day, Unassigned included."""
    c = _crm(spark, root)
    return rep_ops.rep_daily_opportunities(c.opportunities, c.leads, c.reps, start, end)


def rep_daily_metrics(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Activity and pipeline per rep and day combined into one zero-filled row."""
    c = _crm(spark, root)
    return rep_ops.rep_daily_metrics(c.activities, c.opportunities, c.leads, c.reps, start, end)


def rep_funnel_reconciliation(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Per day: funnel opportunity and pipeline totals against what is credited to reps, and the rest."""
    c = _crm(spark, root)
    return rep_ops.rep_funnel_reconciliation(c.opportunities, c.leads, c.reps, start, end)


# ---- status history ---------------------------------------------------------------------

def funnel_stage_metrics(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Per day and status: leads in the status at the end of the day and moves forward, backward and out."""
    return stages.funnel_stage_metrics(_crm(spark, root).stage_history, start, end)


def stage_dwell_days(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Completed stays per status whose leaving move falls in the range, with their mean length in days."""
    return stages.stage_dwell_days(_crm(spark, root).stage_history, start, end)


def stage_transition_matrix(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Status moves dated in the range per (from, to) pair, with the distinct leads making them."""
    return stages.stage_transition_matrix(_crm(spark, root).stage_history, start, end)


# ---- deals and channels --------------------------------------------------------------------

def opportunity_flow_by_owner(spark, root, out: str | None = None, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Write, per day and owner, the deals created, won and lost that day and those still open; return the rows."""
    out = out or scratch_path(spark, "flow")
    table = "opportunity_flow_by_owner"
    refresh.backfill_date_range(_crm(spark, root), out, start, end, [table])
    return read_metric_table(spark, table, refresh.table_path(out, table)).select(*METRIC_TABLES[table].schema.names)


def quarter_deal_outcomes(spark, root, first_quarter=dt.date(2025, 4, 1), last_quarter=dt.date(2026, 4, 1)) -> DataFrame:
    """Deals open at each quarter's start and due in it: how many and how much were won, lost, slipped or left overdue."""
    return deals.quarter_deal_outcomes(_crm(spark, root).opportunity_versions, first_quarter, last_quarter)


def channel_revenue_credit(spark, root) -> DataFrame:
    """Won revenue split over the marketing interactions before each deal closed, per channel."""
    c = _crm(spark, root)
    return channels.channel_revenue_credit(c.opportunities, c.interactions)


def funnel_day_alerts(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Funnel measures at less than half or more than twice their usual level for the weekday."""
    return alerts.funnel_day_alerts(exec_funnel_daily(spark, root, start, end))


def daily_revenue_forecast(spark, root, start=WINDOW_START, end=WINDOW_END, days: int = 30) -> DataFrame:
    """Opportunities closing and revenue won on each of the days after the window, with the error to expect."""
    return forecast.weekday_forecast(exec_funnel_daily(spark, root, start, end), end + dt.timedelta(days=1), days)


def lead_conversion_propensity(spark, root, as_of=WINDOW_END, horizon: int = 90) -> DataFrame:
    """Open leads with their likelihood of an opportunity in the days after ``as_of``."""
    c = _crm(spark, root)
    return propensity.lead_conversion_propensity(c.leads, c.activities, c.interactions, c.opportunities, c.opportunity_versions, as_of, horizon)


def lead_cohort_conversion(spark, root, first_month=WINDOW_START, last_month=WINDOW_END) -> DataFrame:
    """Leads created in each month and the share with an opportunity after each further month."""
    c = _crm(spark, root)
    return cohorts.lead_cohort_conversion(c.leads, c.opportunities, c.opportunity_versions, first_month, last_month)


def funnel_restatements(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Each day's funnel figures as first reported and as known now, and the day they settled."""
    c = _crm(spark, root)
    return restatements.funnel_restatements(c.leads, c.activities, c.opportunity_versions, start, end)


def match_leads_to_accounts(spark, root) -> DataFrame:
    """Leads without an account whose company has an account's name, give or take one typing error."""
    c = _crm(spark, root)
    return accounts.match_leads_to_accounts(c.leads, c.accounts)


# ---- approximate views --------------------------------------------------------------------

def approx_engaged_leads_daily(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Estimated distinct leads touched per day (HyperLogLog sketches)."""
    return approx.approx_engaged_leads_daily(_crm(spark, root).activities, start, end)


def approx_active_leads_per_rep(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Estimated distinct leads each acting rep touched per day."""
    return approx.approx_active_leads_per_rep(_crm(spark, root).activities, start, end)


def first_touch_latency_quantiles(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Approximate median and 90th percentile of days to first touch for leads created each day."""
    c = _crm(spark, root)
    return approx.first_touch_latency_quantiles(c.leads, c.activities, start, end)


def deal_amount_quantiles_daily(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Approximate median and 90th percentile of opportunity amounts closing each day."""
    return approx.deal_amount_quantiles_daily(_crm(spark, root).opportunities, start, end)


# ---- data quality -------------------------------------------------------------------------

def crm_orphan_report(spark, root) -> DataFrame:
    """Per reference between CRM tables: rows, NULL references and references to nothing."""
    return quality.crm_orphan_report(_crm(spark, root))


def crm_null_profile(spark, root) -> DataFrame:
    """Per column of every CRM table: rows, NULLs and blank text values."""
    return quality.crm_null_profile(_crm(spark, root))


def crm_vocabulary_audit(spark, root) -> DataFrame:
    """Every raw spelling of the coded text columns with its count, normal form and won/lost flags."""
    return quality.crm_vocabulary_audit(_crm(spark, root))


def source_key_violations(spark, root) -> DataFrame:
    """Source key values that are NULL or repeated, and whether their rows are identical copies."""
    return quality.source_key_violations(_crm(spark, root))


def metric_key_violations(spark, root) -> DataFrame:
    """Keys of reps that would refuse every per-rep metric write."""
    return sinks.key_violations(_crm(spark, root).reps, ["rep_id"])


def deduplicate_crm_mirror(spark, root, out: str | None = None) -> DataFrame:
    """Write leads, activities, opportunities and status history with one row per id; report rows before and after."""
    out = out or scratch_path(spark, "dedup")
    return quality.deduplicate_crm_mirror(_crm(spark, root), out)


def erase_deleted_leads(spark, root, out: str | None = None) -> DataFrame:
    """Write copies of the mirror's tables without any trace of leads deleted in the CRM; report rows deleted, cleared and left."""
    return erasure.erase_deleted_leads(_crm(spark, root), out or scratch_path(spark, "erased"))


def late_activity_days(spark, root, cutoff: dt.datetime = LATE_LOAD_CUTOFF) -> DataFrame:
    """Activity days holding rows loaded at or after the cutoff: the days a new load changes."""
    return refresh.late_activity_days(_crm(spark, root).activities, cutoff)


# ---- refresh, backfill and monitoring -----------------------------------------------------

def run_daily_metrics(spark, root, out: str | None = None, run_date: dt.date | None = None,
                      today: dt.date | None = None) -> DataFrame:
    """Refresh the seven daily tables for one day (by default the day before the current date) and return its run-log row."""
    out = out or scratch_path(spark, "daily")
    return refresh.run_daily_metrics(_crm(spark, root), out, run_date, today)


def backfill_date_range(spark, root, out: str | None = None, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Refresh the seven daily tables for every day of the range and return the run-log rows."""
    out = out or scratch_path(spark, "backfill")
    return refresh.backfill_date_range(_crm(spark, root), out, start, end)


def backfill_last_n_days(spark, root, out: str | None = None, n: int = 30,
                         today: dt.date | None = None) -> DataFrame:
    """Refresh the seven daily tables for the n days before today (the current date) and return the run-log rows."""
    out = out or scratch_path(spark, "backfill")
    return refresh.backfill_last_n_days(_crm(spark, root), out, n, today)


def refresh_declared_tables(spark, root, out: str | None = None, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Write the lead, rep and status-movement tables that the daily refresh leaves out, for every
    day of the range, and return the run-log rows."""
    out = out or scratch_path(spark, "declared")
    return refresh.backfill_date_range(_crm(spark, root), out, start, end, tuple(refresh.DECLARED_TABLES))


def run_log(spark, root, out: str | None = None, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Backfill the window and return the run-log rows that run appended."""
    return backfill_date_range(spark, root, out, start, end)


def metrics_freshness(spark, root, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Per day and metric table: refresh attempts, failures, last success and whether the day is fresh."""
    return refresh.metrics_freshness(_crm(spark, root).refresh_runs, start, end)


def conform_metric_table(spark, root, out: str | None = None, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Conform the daily lead metrics to their declared table (created when absent) and
    return the table read back without its audit column."""
    out = out or scratch_path(spark, "conform")
    path = f"{out}/daily_lead_metrics"
    create_if_absent(spark, "daily_lead_metrics", path)
    rows = conform(daily_lead_metrics(spark, root, start, end), "daily_lead_metrics")
    sinks.replace_days(rows, path, refresh.days_between(start, end), METRIC_TABLES["daily_lead_metrics"].keys,
                       METRIC_TABLES["daily_lead_metrics"].audit_column)
    return read_metric_table(spark, "daily_lead_metrics", path).select(
        *[n for n, _ in METRIC_TABLES["daily_lead_metrics"].columns])


def reporting_dimensions(spark, root, out: str | None = None, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Write the date and rep dimensions for dashboards over the metric tables; return the reps."""
    c = _crm(spark, root)
    return dimensions.write_dimensions(c.reps, c.activities, out or scratch_path(spark, "dimensions"), start, end)


def lead_interaction_export(spark, root, out: str | None = None) -> DataFrame:
    """Write the lead interaction counts as a CSV folder and read them back typed."""
    out = out or scratch_path(spark, "export")
    c = _crm(spark, root)
    rows = lead_ops.lead_interaction_counts(c.leads, c.reps, c.interactions, ordered=False)
    sinks.export_csv(rows, out, order_by=["lead_id"])
    return sinks.read_csv(spark, out, "lead_id bigint, created_at timestamp_ntz, rep_name string, "
                                      "interaction_count bigint")


# ---- raw exports --------------------------------------------------------------------------

def quarantined_export_records(spark, root, out: str | None = None) -> DataFrame:
    """Write every failing export line with its first failed check and raw payload to
    ``out/quarantine.parquet``; return record_id, object_type and reason read back."""
    from revpulse.sources.exports import judged_lines
    out = out or scratch_path(spark, "quarantine")
    bad = (judged_lines(_crm(spark, root).export_records).where("reason IS NOT NULL")
           .select("record_id", "object_type", "reason", "payload"))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine.parquet")
    return spark.read.parquet(f"{out}/quarantine.parquet").select("record_id", "object_type", "reason")


def lead_version_history(spark, root) -> DataFrame:
    """Every known version of each lead, from the mirror and the export lines, with its validity period."""
    c = _crm(spark, root)
    return versions.lead_version_history(c.leads, c.export_records)


def ingest_crm_exports(spark, root, out: str | None = None) -> DataFrame:
    """Merge the export lines into copies of leads, opportunities and activities under
    ``out`` (the sources stay as they are) and return one action row per winning id."""
    from revpulse.sources.exports import ingest_crm_exports as ingest, write_ingest
    out = out or scratch_path(spark, "ingest")
    return write_ingest(ingest(_crm(spark, root)), out)
