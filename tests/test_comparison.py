"""Two sets of metric tables compared value by value."""

from __future__ import annotations

from revpulse.plans.comparison import compare_metric_tables
from revpulse.plans.sinks import replace_days
from revpulse.plans.tables import METRIC_TABLES
from revpulse.session import scratch_path
from tests.conftest import d

DAYS = [d("2025-03-01"), d("2025-03-02"), d("2025-03-03")]
TABLE = "lead_status_snapshot"


def _set(spark, rows):
    root = scratch_path(spark, "test")
    frame = spark.createDataFrame(rows, "metric_date date, status string, leads_in_status int, avg_age_days double")
    replace_days(frame.withColumn("avg_age_days", frame.avg_age_days.cast("decimal(12,4)")), f"{root}/{TABLE}", DAYS, METRIC_TABLES[TABLE].keys)
    return root


def test_comparison_by_hand(spark):
    a, b, c = DAYS
    old = _set(spark, [(a, "New", 1, None), (a, "Working", 2, 1.5), (b, "New", 3, None), (b, "new", 3, 2.0)])
    new = _set(spark, [(a, "New", 1, None), (a, "Working", 4, 1.25), (b, "New", 3, 0.0), (c, "New", 1, None)])

    def compared(first, second):
        out = scratch_path(spark, "test")
        counts = {(r[1].day): tuple(r[2:]) for r in compare_metric_tables(spark, first, second, out, [TABLE]).collect()}
        cells = {tuple(r) for r in spark.read.parquet(out).drop("table_name").collect()}
        return counts, cells

    counts, cells = compared(old, new)
    assert counts == {1: (2, 2, 0, 0, 1), 2: (2, 1, 1, 0, 1), 3: (0, 1, 0, 1, 0)}

    def key(day, status):
        return f'{{"metric_date":"{day}","status":"{status}"}}'

    assert cells == {
        (a, key(a, "Working"), True, True, "leads_in_status", "2", "4"), (a, key(a, "Working"), True, True, "avg_age_days", "1.5000", "1.2500"),
        (b, key(b, "New"), True, True, "avg_age_days", None, "0.0000"),
        (b, key(b, "new"), True, False, "leads_in_status", "3", None), (b, key(b, "new"), True, False, "avg_age_days", "2.0000", None),
        (c, key(c, "New"), False, True, "leads_in_status", None, "1"), (c, key(c, "New"), False, True, "avg_age_days", None, None)}
    swapped, _ = compared(new, old)
    assert swapped == {day: (n2, n1, o2, o1, ch) for day, (n1, n2, o1, o2, ch) in counts.items()}
    same, none = compared(old, old)
    assert same == {1: (2, 2, 0, 0, 0), 2: (2, 2, 0, 0, 0)} and not none
