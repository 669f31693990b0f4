-- Per reps row and day of the default window: touches, leads, credited opportunities.
WITH days AS (
  SELECT CAST(d AS DATE) AS metric_date FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
),
t AS (SELECT CAST(activity_ts AS DATE) AS metric_date, rep_id, count(*) AS touches
      FROM activities WHERE activity_ts IS NOT NULL GROUP BY 1, 2),
lc AS (SELECT CAST(created_at AS DATE) AS metric_date, rep_id, count(*) AS leads_created
       FROM leads WHERE created_at IS NOT NULL GROUP BY 1, 2),
o AS (SELECT o.close_date AS metric_date, l.rep_id, count(*) AS opps_created,
             coalesce(sum(o.amount), 0) AS pipeline_created,
             coalesce(sum(o.amount) FILTER (WHERE o.stage_name ILIKE '%won%'), 0) AS revenue_won
      FROM opportunities o JOIN leads l ON l.lead_id = o.lead_id
      WHERE o.close_date IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT d.metric_date, r.rep_id, coalesce(t.touches, 0) AS touches, coalesce(lc.leads_created, 0) AS leads_created,
         coalesce(o.opps_created, 0) AS opps_created, coalesce(o.pipeline_created, 0) AS pipeline_created,
         coalesce(o.revenue_won, 0) AS revenue_won
  FROM reps r CROSS JOIN days d
  LEFT JOIN t ON t.rep_id = r.rep_id AND t.metric_date = d.metric_date
  LEFT JOIN lc ON lc.rep_id = r.rep_id AND lc.metric_date = d.metric_date
  LEFT JOIN o ON o.rep_id = r.rep_id AND o.metric_date = d.metric_date
)
SELECT metric_date, rep_id, CAST(touches AS INTEGER) AS touches, CAST(leads_created AS INTEGER) AS leads_created,
       CAST(opps_created AS INTEGER) AS opps_created, CAST(pipeline_created AS DECIMAL(14,2)) AS pipeline_created,
       CAST(revenue_won AS DECIMAL(14,2)) AS revenue_won,
       CASE WHEN opps_created > 0 THEN CAST(sign(touches) * ((20000 * CAST(abs(touches) AS HUGEINT) + opps_created) // (2 * CAST(opps_created AS HUGEINT))) / 10000 AS DECIMAL(12,4)) END AS touches_per_opp
FROM j
