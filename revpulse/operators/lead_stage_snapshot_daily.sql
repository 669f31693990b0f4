-- Lead rows per derived stage as of now, stamped on every day of the default window.
WITH days AS (
  SELECT CAST(d AS DATE) AS metric_date FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
),
staged AS (
  SELECT CASE
           WHEN NOT EXISTS (SELECT 1 FROM activities a WHERE a.lead_id = l.lead_id AND a.activity_ts IS NOT NULL) THEN 'Unengaged'
           WHEN NOT EXISTS (SELECT 1 FROM opportunities o WHERE o.lead_id = l.lead_id) THEN 'Engaged'
           ELSE 'Converted to Opportunity' END AS lead_stage
  FROM leads l
)
SELECT d.metric_date, s.lead_stage, CAST(count(*) AS INTEGER) AS leads_in_stage
FROM staged s CROSS JOIN days d
GROUP BY d.metric_date, s.lead_stage
