-- Activity and pipeline per rep and day combined, zero-filled, Unassigned as -1.
WITH a AS (
  SELECT CAST(a.activity_ts AS DATE) AS metric_date, coalesce(r.rep_id, CAST(-1 AS BIGINT)) AS rep_id,
         count(*) FILTER (WHERE lower(trim(a.activity_type)) = 'call') AS calls,
         count(*) FILTER (WHERE lower(trim(a.activity_type)) = 'email') AS emails,
         count(*) FILTER (WHERE lower(trim(a.activity_type)) = 'meeting') AS meetings
  FROM activities a LEFT JOIN reps r ON r.rep_id = a.rep_id
  WHERE a.activity_ts >= TIMESTAMP '2025-01-01' AND a.activity_ts < TIMESTAMP '2026-07-01'
  GROUP BY 1, 2
),
owner AS (SELECT lead_id, max(rep_id) AS owner FROM leads GROUP BY lead_id),
o AS (
  SELECT o.close_date AS metric_date, coalesce(r.rep_id, CAST(-1 AS BIGINT)) AS rep_id, count(*) AS opps,
         count(*) FILTER (WHERE o.stage_name ILIKE '%won%') AS won,
         coalesce(sum(o.amount) FILTER (WHERE o.stage_name ILIKE '%won%'), 0) AS revenue
  FROM opportunities o LEFT JOIN owner w ON w.lead_id = o.lead_id LEFT JOIN reps r ON r.rep_id = w.owner
  WHERE o.close_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
  GROUP BY 1, 2
)
SELECT coalesce(a.metric_date, o.metric_date) AS metric_date, coalesce(a.rep_id, o.rep_id) AS rep_id,
       CAST(coalesce(a.calls, 0) AS INTEGER) AS calls_made, CAST(coalesce(a.emails, 0) AS INTEGER) AS emails_sent,
       CAST(coalesce(a.meetings, 0) AS INTEGER) AS meetings_held, CAST(coalesce(o.opps, 0) AS INTEGER) AS opps_created,
       CAST(coalesce(o.won, 0) AS INTEGER) AS deals_won, CAST(coalesce(o.revenue, 0) AS DECIMAL(12,2)) AS revenue_won
FROM a FULL OUTER JOIN o ON a.metric_date = o.metric_date AND a.rep_id = o.rep_id
