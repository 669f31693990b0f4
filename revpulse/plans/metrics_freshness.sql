-- Refresh attempts, failures and last success per day of the default window and table.
WITH days AS (
  SELECT CAST(d AS DATE) AS metric_date FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
),
tabs AS (SELECT DISTINCT table_name FROM refresh_runs),
agg AS (SELECT metric_date, table_name, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failures,
               max(finished_at) FILTER (WHERE status = 'success') AS last_success_at
        FROM refresh_runs GROUP BY 1, 2)
SELECT d.metric_date, t.table_name, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts,
       CAST(coalesce(a.failures, 0) AS BIGINT) AS failures, a.last_success_at, a.last_success_at IS NOT NULL AS is_fresh
FROM days d CROSS JOIN tabs t LEFT JOIN agg a ON a.metric_date = d.metric_date AND a.table_name = t.table_name
