-- Activity counts per rep and day; unknown or missing reps as -1 'Unassigned'.
SELECT CAST(a.activity_ts AS DATE) AS metric_date,
       CASE WHEN r.rep_id IS NULL THEN CAST(-1 AS BIGINT) ELSE r.rep_id END AS rep_id,
       CASE WHEN r.rep_id IS NULL THEN 'Unassigned' ELSE r.rep_name END AS rep_name,
       CAST(count(*) FILTER (WHERE lower(trim(a.activity_type)) = 'call') AS INTEGER) AS calls,
       CAST(count(*) FILTER (WHERE lower(trim(a.activity_type)) = 'email') AS INTEGER) AS emails,
       CAST(count(*) FILTER (WHERE lower(trim(a.activity_type)) = 'meeting') AS INTEGER) AS meetings,
       CAST(count(*) AS INTEGER) AS total_activities
FROM activities a LEFT JOIN reps r ON r.rep_id = a.rep_id
WHERE a.activity_ts >= TIMESTAMP '2025-01-01' AND a.activity_ts < TIMESTAMP '2026-07-01'
GROUP BY 1, 2, 3
