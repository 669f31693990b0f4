-- One zero-filled row per day of the default window.
WITH days AS (
  SELECT CAST(d AS DATE) AS metric_date FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
),
l AS (SELECT CAST(created_at AS DATE) AS metric_date, count(*) AS n,
             count(*) FILTER (WHERE lower(trim(status)) = 'qualified') AS q,
             count(*) FILTER (WHERE lower(trim(status)) = 'disqualified') AS dq
      FROM leads WHERE created_at IS NOT NULL GROUP BY 1),
m AS (SELECT CAST(activity_ts AS DATE) AS metric_date, count(*) AS n FROM activities
      WHERE activity_ts IS NOT NULL AND lower(trim(activity_type)) = 'meeting' GROUP BY 1),
o AS (SELECT close_date AS metric_date, count(*) AS n,
             count(*) FILTER (WHERE stage_name ILIKE '%won%') AS won,
             count(*) FILTER (WHERE stage_name ILIKE '%lost%') AS lost,
             coalesce(sum(amount) FILTER (WHERE stage_name ILIKE '%won%'), 0) AS revenue
      FROM opportunities WHERE close_date IS NOT NULL GROUP BY 1)
SELECT d.metric_date,
       CAST(coalesce(l.n, 0) AS INTEGER) AS new_leads, CAST(coalesce(l.q, 0) AS INTEGER) AS qualified_leads,
       CAST(coalesce(l.dq, 0) AS INTEGER) AS disqualified_leads, CAST(coalesce(m.n, 0) AS INTEGER) AS meetings_scheduled,
       CAST(coalesce(o.n, 0) AS INTEGER) AS opportunities_created, CAST(coalesce(o.won, 0) AS INTEGER) AS deals_won,
       CAST(coalesce(o.lost, 0) AS INTEGER) AS deals_lost, CAST(coalesce(o.revenue, 0) AS DECIMAL(12,2)) AS revenue_won
FROM days d LEFT JOIN l USING (metric_date) LEFT JOIN m USING (metric_date) LEFT JOIN o USING (metric_date)
