-- Activity days holding rows logged at or after 2026-06-01 for an earlier day.
SELECT CAST(activity_ts AS DATE) AS metric_date, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(count(DISTINCT rep_id) AS BIGINT) AS late_reps,
       CAST(floor(max(epoch_us(logged_at) - epoch_us(activity_ts)) / 86400000000) AS INTEGER) AS max_delay_days
FROM activities
WHERE logged_at >= TIMESTAMP '2026-06-01' AND activity_ts IS NOT NULL AND CAST(activity_ts AS DATE) < DATE '2026-06-01'
GROUP BY 1
