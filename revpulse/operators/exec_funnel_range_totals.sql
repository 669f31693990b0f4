-- The executive funnel over the whole default window in one row, pooled.
WITH ft AS (SELECT lead_id, min(activity_ts) AS f FROM activities WHERE lead_id IS NOT NULL AND activity_ts IS NOT NULL GROUP BY 1),
lc AS (SELECT count(*) AS leads_created, count(ft.f) AS touched, sum(epoch_us(ft.f) - epoch_us(l.created_at)) AS touch_us
       FROM leads l LEFT JOIN ft ON ft.lead_id = l.lead_id
       WHERE l.created_at >= TIMESTAMP '2025-01-01' AND l.created_at < TIMESTAMP '2026-07-01'),
en AS (SELECT count(*) AS leads_engaged FROM ft
       WHERE f >= TIMESTAMP '2025-01-01' AND f < TIMESTAMP '2026-07-01' AND lead_id IN (SELECT lead_id FROM leads)),
op AS (SELECT count(*) AS opps_created, count(*) FILTER (WHERE stage_name ILIKE '%won%') AS opps_won,
              count(*) FILTER (WHERE stage_name ILIKE '%lost%') AS opps_lost, coalesce(sum(amount), 0) AS pipeline_created,
              coalesce(sum(amount) FILTER (WHERE stage_name ILIKE '%won%'), 0) AS revenue_won
       FROM opportunities WHERE close_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'),
pr AS (SELECT count(*) AS pairs, sum(epoch_us(CAST(o.close_date AS TIMESTAMP)) - epoch_us(l.created_at)) AS pair_us
       FROM opportunities o JOIN leads l ON l.lead_id = o.lead_id
       WHERE o.close_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30' AND l.created_at IS NOT NULL)
SELECT DATE '2025-01-01' AS start_date, DATE '2026-06-30' AS end_date,
       CAST(leads_created AS BIGINT) AS leads_created, CAST(leads_engaged AS BIGINT) AS leads_engaged,
       CAST(opps_created AS BIGINT) AS opps_created, CAST(opps_won AS BIGINT) AS opps_won, CAST(opps_lost AS BIGINT) AS opps_lost,
       CAST(pipeline_created AS DECIMAL(18,2)) AS pipeline_created, CAST(revenue_won AS DECIMAL(18,2)) AS revenue_won,
       CASE WHEN leads_created > 0 THEN CAST(sign(opps_created) * ((20000 * CAST(abs(opps_created) AS HUGEINT) + leads_created) // (2 * CAST(leads_created AS HUGEINT))) / 10000 AS DECIMAL(9,4)) END AS lead_to_opp_conv_pct,
       CASE WHEN touched > 0 THEN CAST(sign(touch_us) * ((20000 * CAST(abs(touch_us) AS HUGEINT) + touched * CAST(86400000000 AS HUGEINT)) // (2 * touched * CAST(86400000000 AS HUGEINT))) / 10000 AS DECIMAL(12,4)) END AS avg_days_to_first_touch,
       CASE WHEN pairs > 0 THEN CAST(sign(pair_us) * ((20000 * CAST(abs(pair_us) AS HUGEINT) + pairs * CAST(86400000000 AS HUGEINT)) // (2 * pairs * CAST(86400000000 AS HUGEINT))) / 10000 AS DECIMAL(12,4)) END AS avg_days_lead_to_opp
FROM lc, en, op, pr
