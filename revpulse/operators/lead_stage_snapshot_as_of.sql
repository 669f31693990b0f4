-- Stage counts as they stood at the end of each day of the default window.
WITH days AS (
  SELECT CAST(d AS DATE) AS metric_date FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
),
ft AS (SELECT lead_id, CAST(min(activity_ts) AS DATE) AS ft_day FROM activities WHERE activity_ts IS NOT NULL GROUP BY 1),
fo AS (SELECT lead_id, min(close_date) AS fo_day FROM opportunities WHERE close_date IS NOT NULL GROUP BY 1),
l AS (SELECT CAST(l.created_at AS DATE) AS cd, ft.ft_day, fo.fo_day FROM leads l
      LEFT JOIN ft ON ft.lead_id = l.lead_id LEFT JOIN fo ON fo.lead_id = l.lead_id WHERE l.created_at IS NOT NULL),
s AS (
  SELECT d.metric_date,
         CASE WHEN l.ft_day IS NULL OR l.ft_day > d.metric_date THEN 'Unengaged'
              WHEN l.fo_day IS NULL OR l.fo_day > d.metric_date THEN 'Engaged'
              ELSE 'Converted to Opportunity' END AS lead_stage
  FROM days d JOIN l ON l.cd <= d.metric_date
),
stages AS (SELECT * FROM (VALUES ('Unengaged'), ('Engaged'), ('Converted to Opportunity')) v(lead_stage)),
c AS (SELECT metric_date, lead_stage, count(*) AS n FROM s GROUP BY 1, 2)
SELECT d.metric_date, st.lead_stage, CAST(coalesce(c.n, 0) AS INTEGER) AS leads_in_stage
FROM days d CROSS JOIN stages st LEFT JOIN c ON c.metric_date = d.metric_date AND c.lead_stage = st.lead_stage
