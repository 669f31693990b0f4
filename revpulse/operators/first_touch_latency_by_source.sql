-- Speed to first touch per creation day and lead-source label.
WITH ft AS (SELECT lead_id, min(activity_ts) AS f FROM activities WHERE activity_ts IS NOT NULL GROUP BY 1),
l AS (
  SELECT CAST(l.created_at AS DATE) AS metric_date,
         CASE WHEN n IS NULL OR n = '' OR n = 'Unknown' THEN 'Unknown' ELSE n END AS lead_source,
         ft.f, l.created_at
  FROM (SELECT *, array_to_string(list_transform(string_split(lower(trim(lead_source)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS n FROM leads) l LEFT JOIN ft ON ft.lead_id = l.lead_id
  WHERE l.created_at >= TIMESTAMP '2025-01-01' AND l.created_at < TIMESTAMP '2026-07-01'
),
agg AS (SELECT metric_date, lead_source, count(*) AS n, count(f) AS t, sum(epoch_us(f) - epoch_us(created_at)) AS us
        FROM l GROUP BY 1, 2)
SELECT metric_date, lead_source, CAST(n AS INTEGER) AS leads_created, CAST(t AS INTEGER) AS leads_touched,
       CASE WHEN t > 0 THEN CAST(sign(us) * ((20000 * CAST(abs(us) AS HUGEINT) + t * CAST(86400000000 AS HUGEINT)) // (2 * t * CAST(86400000000 AS HUGEINT))) / 10000 AS DECIMAL(12,4)) END AS avg_days_to_first_touch
FROM agg
