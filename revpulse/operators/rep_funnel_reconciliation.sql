-- Funnel opportunity totals per day against what is credited to reps, and the rest.
WITH days AS (
  SELECT CAST(d AS DATE) AS metric_date FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
),
credit AS (
  SELECT l.lead_id, count(*) AS n_credit FROM leads l JOIN (SELECT DISTINCT rep_id FROM reps) r ON r.rep_id = l.rep_id
  GROUP BY 1
),
o AS (
  SELECT o.close_date AS metric_date, o.amount, coalesce(c.n_credit, 0) AS n_credit
  FROM opportunities o LEFT JOIN credit c ON c.lead_id = o.lead_id
  WHERE o.close_date IS NOT NULL
),
agg AS (
  SELECT metric_date, count(*) AS opps_total, sum(n_credit) AS opps_credited,
         count(*) FILTER (WHERE n_credit = 0) AS opps_uncredited,
         coalesce(sum(amount), 0) AS pipeline_total, coalesce(sum(amount * n_credit), 0) AS pipeline_credited,
         coalesce(sum(amount) FILTER (WHERE n_credit = 0), 0) AS pipeline_uncredited
  FROM o GROUP BY 1
)
SELECT d.metric_date, CAST(coalesce(opps_total, 0) AS BIGINT) AS opps_total,
       CAST(coalesce(opps_credited, 0) AS BIGINT) AS opps_credited,
       CAST(coalesce(opps_uncredited, 0) AS BIGINT) AS opps_uncredited,
       CAST(coalesce(pipeline_total, 0) AS DECIMAL(16,2)) AS pipeline_total,
       CAST(coalesce(pipeline_credited, 0) AS DECIMAL(16,2)) AS pipeline_credited,
       CAST(coalesce(pipeline_uncredited, 0) AS DECIMAL(16,2)) AS pipeline_uncredited
FROM days d LEFT JOIN agg USING (metric_date)
