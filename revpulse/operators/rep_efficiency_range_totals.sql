-- Rep scorecard over the default window: summed daily measures, pooled touches per opportunity.
WITH t AS (SELECT rep_id, count(*) AS touches FROM activities
           WHERE activity_ts >= TIMESTAMP '2025-01-01' AND activity_ts < TIMESTAMP '2026-07-01' GROUP BY 1),
lc AS (SELECT rep_id, count(*) AS leads_created FROM leads
       WHERE created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2026-07-01' GROUP BY 1),
o AS (SELECT l.rep_id, count(*) AS opps_created, coalesce(sum(o.amount), 0) AS pipeline_created,
             coalesce(sum(o.amount) FILTER (WHERE o.stage_name ILIKE '%won%'), 0) AS revenue_won
      FROM opportunities o JOIN leads l ON l.lead_id = o.lead_id
      WHERE o.close_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30' GROUP BY 1),
j AS (SELECT r.rep_id, coalesce(t.touches, 0) AS touches, coalesce(lc.leads_created, 0) AS leads_created,
             coalesce(o.opps_created, 0) AS opps_created, coalesce(o.pipeline_created, 0) AS pipeline_created,
             coalesce(o.revenue_won, 0) AS revenue_won
      FROM reps r LEFT JOIN t ON t.rep_id = r.rep_id LEFT JOIN lc ON lc.rep_id = r.rep_id
      LEFT JOIN o ON o.rep_id = r.rep_id)
SELECT rep_id, CAST(touches AS BIGINT) AS touches, CAST(leads_created AS BIGINT) AS leads_created,
       CAST(opps_created AS BIGINT) AS opps_created, CAST(pipeline_created AS DECIMAL(16,2)) AS pipeline_created,
       CAST(revenue_won AS DECIMAL(16,2)) AS revenue_won,
       CASE WHEN opps_created > 0 THEN CAST(sign(touches) * ((20000 * CAST(abs(touches) AS HUGEINT) + opps_created) // (2 * CAST(opps_created AS HUGEINT))) / 10000 AS DECIMAL(12,4)) END AS touches_per_opp
FROM j
