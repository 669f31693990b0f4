-- Opportunities per lead owner and close day; missing or unknown owners as -1 'Unassigned'.
WITH owner AS (SELECT lead_id, max(rep_id) AS owner FROM leads GROUP BY lead_id),
o AS (
  SELECT o.close_date AS metric_date, o.amount, o.stage_name, r.rep_id AS known_rep, r.rep_name
  FROM opportunities o
  LEFT JOIN owner w ON w.lead_id = o.lead_id
  LEFT JOIN reps r ON r.rep_id = w.owner
  WHERE o.close_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
)
SELECT metric_date,
       coalesce(known_rep, CAST(-1 AS BIGINT)) AS rep_id,
       CASE WHEN known_rep IS NULL THEN 'Unassigned' ELSE rep_name END AS rep_name,
       CAST(count(*) AS INTEGER) AS opps_created,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(14,2)) AS pipeline_created,
       CAST(count(*) FILTER (WHERE stage_name ILIKE '%won%') AS INTEGER) AS opps_won,
       CAST(coalesce(sum(amount) FILTER (WHERE stage_name ILIKE '%won%'), 0) AS DECIMAL(14,2)) AS revenue_won
FROM o GROUP BY 1, 2, 3
