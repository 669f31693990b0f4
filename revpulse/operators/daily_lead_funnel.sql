-- Lead funnel per day and source label over the default window.
WITH days AS (
  SELECT CAST(d AS DATE) AS metric_date FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
),
lab AS (
  SELECT lead_id, created_at, status,
         CASE WHEN n IS NULL OR n = '' OR n = 'Unknown' THEN 'Unknown' ELSE n END AS lead_source
  FROM (SELECT *, array_to_string(list_transform(string_split(lower(trim(lead_source)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS n FROM leads)
),
labels AS (SELECT DISTINCT lead_source FROM lab UNION SELECT 'Unknown'),
lead_label AS (SELECT lead_id, min(lead_source) AS lead_source FROM lab GROUP BY lead_id),
opp AS (
  SELECT o.close_date AS metric_date, coalesce(ll.lead_source, 'Unknown') AS lead_source, count(*) AS n
  FROM opportunities o LEFT JOIN lead_label ll ON ll.lead_id = o.lead_id
  WHERE o.close_date IS NOT NULL GROUP BY 1, 2
)
SELECT d.metric_date, g.lead_source,
       CAST((SELECT count(*) FROM lab WHERE lab.lead_source = g.lead_source AND CAST(lab.created_at AS DATE) <= d.metric_date) AS INTEGER) AS total_leads,
       CAST((SELECT count(*) FROM lab WHERE lab.lead_source = g.lead_source AND CAST(lab.created_at AS DATE) = d.metric_date) AS INTEGER) AS new_leads,
       CAST((SELECT count(*) FROM lab WHERE lab.lead_source = g.lead_source AND CAST(lab.created_at AS DATE) = d.metric_date AND lower(trim(lab.status)) = 'qualified') AS INTEGER) AS qualified_leads,
       CAST(coalesce(opp.n, 0) AS INTEGER) AS opps_created
FROM days d CROSS JOIN labels g
LEFT JOIN opp ON opp.metric_date = d.metric_date AND opp.lead_source = g.lead_source
