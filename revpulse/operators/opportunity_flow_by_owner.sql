WITH v AS (
    SELECT DISTINCT version_id, opp_id, saved_at, CAST(saved_at AS DATE) AS day, coalesce(amount, 0) AS amount,
           coalesce(contains(lower(stage_name), 'won'), false) AS won, coalesce(contains(lower(stage_name), 'lost'), false) AS lost,
           CASE WHEN rep_id IN (SELECT rep_id FROM reps) THEN rep_id ELSE -1 END AS rep_id
    FROM opportunity_versions
), s AS (
    SELECT *, lag(won) OVER w AS was_won, lag(lost) OVER w AS was_lost, row_number() OVER w = 1 AS is_new,
           lead(saved_at) OVER w AS until
    FROM v WINDOW w AS (PARTITION BY opp_id ORDER BY saved_at, version_id)
), flow AS (
    SELECT day AS metric_date, rep_id, count(*) FILTER (WHERE is_new) AS created, sum(amount) FILTER (WHERE is_new) AS pipeline,
           count(*) FILTER (WHERE won AND was_won IS NOT TRUE) AS won, sum(amount) FILTER (WHERE won AND was_won IS NOT TRUE) AS revenue,
           count(*) FILTER (WHERE lost AND was_lost IS NOT TRUE) AS lost
    FROM s GROUP BY ALL
), open AS (
    SELECT CAST(d AS DATE) AS metric_date, rep_id, count(*) AS deals, sum(amount) AS amount
    FROM generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY) t(d)
    JOIN s ON s.day <= CAST(d AS DATE) AND (s.until IS NULL OR CAST(s.until AS DATE) > CAST(d AS DATE))
    WHERE NOT won AND NOT lost GROUP BY ALL
)
SELECT metric_date, rep_id, CAST(coalesce(created, 0) AS INTEGER) AS opps_created,
       CAST(coalesce(pipeline, 0) AS DECIMAL(18,2)) AS pipeline_created, CAST(coalesce(won, 0) AS INTEGER) AS opps_won,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue_won, CAST(coalesce(lost, 0) AS INTEGER) AS opps_lost,
       CAST(coalesce(deals, 0) AS INTEGER) AS open_opps, CAST(coalesce(open.amount, 0) AS DECIMAL(18,2)) AS open_pipeline
FROM flow FULL JOIN open USING (metric_date, rep_id)
WHERE metric_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
  AND (coalesce(created, 0) > 0 OR coalesce(won, 0) > 0 OR coalesce(lost, 0) > 0 OR coalesce(deals, 0) > 0)
