-- Lead rows per current status label on each day with their mean clamped age in days.
WITH days AS (
  SELECT CAST(d AS DATE) AS metric_date FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
),
lab AS (
  SELECT CAST(created_at AS DATE) AS cd,
         CASE WHEN n IS NULL OR n = '' OR n = 'Unknown' THEN 'Unknown' ELSE n END AS status
  FROM (SELECT *, array_to_string(list_transform(string_split(lower(trim(status)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS n FROM leads)
),
agg AS (
  SELECT d.metric_date, lab.status, count(*) AS n, count(lab.cd) AS n_dated,
         sum(CASE WHEN lab.cd IS NULL THEN 0 ELSE greatest(d.metric_date - lab.cd, 0) END) AS age_sum
  FROM days d CROSS JOIN lab GROUP BY 1, 2
)
SELECT metric_date, status, CAST(n AS INTEGER) AS leads_in_status,
       CASE WHEN n_dated > 0 THEN CAST(sign(age_sum) * ((20000 * CAST(abs(age_sum) AS HUGEINT) + n_dated) // (2 * CAST(n_dated AS HUGEINT))) / 10000 AS DECIMAL(12,4)) END AS avg_age_days
FROM agg
