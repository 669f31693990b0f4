-- Executive funnel per day over the default window, computed pair by pair.
WITH days AS (
  SELECT CAST(d AS DATE) AS metric_date
  FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
),
ft AS (
  SELECT lead_id, min(activity_ts) AS first_touch_at
  FROM activities WHERE lead_id IS NOT NULL AND activity_ts IS NOT NULL GROUP BY lead_id
),
lead_day AS (
  SELECT CAST(l.created_at AS DATE) AS metric_date, count(*) AS leads_created,
         count(ft.first_touch_at) AS touched,
         sum(epoch_us(ft.first_touch_at) - epoch_us(l.created_at)) AS touch_us
  FROM leads l LEFT JOIN ft ON ft.lead_id = l.lead_id
  WHERE l.created_at IS NOT NULL GROUP BY 1
),
eng AS (
  SELECT CAST(first_touch_at AS DATE) AS metric_date, count(*) AS leads_engaged
  FROM ft WHERE lead_id IN (SELECT lead_id FROM leads) GROUP BY 1
),
opp_day AS (
  SELECT close_date AS metric_date, count(*) AS opps_created,
         count(*) FILTER (WHERE stage_name ILIKE '%won%') AS opps_won,
         count(*) FILTER (WHERE stage_name ILIKE '%lost%') AS opps_lost,
         coalesce(sum(amount), 0) AS pipeline_created,
         coalesce(sum(amount) FILTER (WHERE stage_name ILIKE '%won%'), 0) AS revenue_won
  FROM opportunities WHERE close_date IS NOT NULL GROUP BY 1
),
pair_day AS (
  SELECT o.close_date AS metric_date, count(*) AS pairs,
         sum(epoch_us(CAST(o.close_date AS TIMESTAMP)) - epoch_us(l.created_at)) AS pair_us
  FROM opportunities o JOIN leads l ON l.lead_id = o.lead_id
  WHERE o.close_date IS NOT NULL AND l.created_at IS NOT NULL GROUP BY 1
),
j AS (
  SELECT d.metric_date,
         coalesce(ld.leads_created, 0) AS leads_created, coalesce(e.leads_engaged, 0) AS leads_engaged,
         coalesce(od.opps_created, 0) AS opps_created, coalesce(od.opps_won, 0) AS opps_won,
         coalesce(od.opps_lost, 0) AS opps_lost, coalesce(od.pipeline_created, 0) AS pipeline_created,
         coalesce(od.revenue_won, 0) AS revenue_won,
         coalesce(ld.touched, 0) AS touched, ld.touch_us, coalesce(pd.pairs, 0) AS pairs, pd.pair_us
  FROM days d
  LEFT JOIN lead_day ld ON ld.metric_date = d.metric_date
  LEFT JOIN eng e ON e.metric_date = d.metric_date
  LEFT JOIN opp_day od ON od.metric_date = d.metric_date
  LEFT JOIN pair_day pd ON pd.metric_date = d.metric_date
)
SELECT metric_date,
       CAST(leads_created AS INTEGER) AS leads_created,
       CAST(leads_engaged AS INTEGER) AS leads_engaged,
       CAST(opps_created AS INTEGER) AS opps_created,
       CAST(opps_won AS INTEGER) AS opps_won,
       CAST(opps_lost AS INTEGER) AS opps_lost,
       CAST(pipeline_created AS DECIMAL(14,2)) AS pipeline_created,
       CAST(revenue_won AS DECIMAL(14,2)) AS revenue_won,
       CASE WHEN leads_created > 0 THEN CAST(sign(opps_created) * ((20000 * CAST(abs(opps_created) AS HUGEINT) + leads_created) // (2 * leads_created)) / 10000 AS DECIMAL(9,4)) END AS lead_to_opp_conv_pct,
       CASE WHEN touched > 0 THEN CAST(sign(touch_us) * ((20000 * CAST(abs(touch_us) AS HUGEINT) + touched * CAST(86400000000 AS HUGEINT)) // (2 * touched * CAST(86400000000 AS HUGEINT))) / 10000 AS DECIMAL(12,4)) END AS avg_days_to_first_touch,
       CASE WHEN pairs > 0 THEN CAST(sign(pair_us) * ((20000 * CAST(abs(pair_us) AS HUGEINT) + pairs * CAST(86400000000 AS HUGEINT)) // (2 * pairs * CAST(86400000000 AS HUGEINT))) / 10000 AS DECIMAL(12,4)) END AS avg_days_lead_to_opp
FROM j
ORDER BY metric_date
