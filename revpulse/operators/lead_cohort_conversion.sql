WITH members AS (
  SELECT DISTINCT lead_id, CAST(date_trunc('month', created_at) AS date) AS cohort_month FROM leads
  WHERE created_at >= '2025-01-01' AND created_at < '2026-07-01'),
opps AS (SELECT opp_id, min(saved_at) AS born FROM opportunity_versions GROUP BY opp_id),
grid AS (
  SELECT m.lead_id, cohort_month, k AS months_since, cohort_month + to_months(CAST(k + 1 AS int)) AS until
  FROM members m, range(18) t(k) WHERE cohort_month + to_months(CAST(k AS int)) < '2026-07-01')
SELECT cohort_month, months_since, count(*) AS leads, count(*) FILTER (born < until) AS converted,
       round(CAST(count(*) FILTER (born < until) AS decimal(18,0)) / count(*), 4)::decimal(9,4) AS conversion_rate
FROM grid LEFT JOIN (SELECT lead_id, min(born) AS born FROM opportunities JOIN opps USING (opp_id) GROUP BY lead_id) USING (lead_id)
GROUP BY ALL
