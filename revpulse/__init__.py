"""revpulse: daily revenue-operations metrics on Apache Spark.

Turns a mirror of CRM tables (leads, activities, opportunities, reps, interactions,
lead status history and raw JSON exports) into date-partitioned daily fact tables:
company funnel, lead stages, rep efficiency, activity, pipeline and data-quality reports.
Every metric is a lazy DataFrame transformation over an inclusive date range, so a daily
run and a long backfill share one plan and one scan of each source.
"""

__version__ = "0.1.0"
