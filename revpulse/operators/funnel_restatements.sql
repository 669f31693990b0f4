-- Every morning's report is worked out in full from what was known then.
WITH days AS (SELECT CAST(range AS date) AS metric_date FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY)),
last_day AS (SELECT greatest((SELECT max(logged_at) FROM activities), (SELECT max(saved_at) FROM opportunity_versions), TIMESTAMP '2026-07-01') AS t),
mornings AS (SELECT CAST(range AS date) AS r FROM range(DATE '2025-01-02', (SELECT CAST(t AS date) + 2 FROM last_day), INTERVAL 1 DAY)),
touches AS (
  SELECT lead_id, CAST(logged_at AS date) AS learnt, min(CAST(activity_ts AS date)) AS day
  FROM activities WHERE activity_ts IS NOT NULL AND lead_id IN (SELECT lead_id FROM leads) GROUP BY ALL),
engaged AS (
  SELECT r, day AS metric_date, count(*) AS leads_engaged
  FROM (SELECT r, lead_id, min(day) AS day FROM mornings JOIN touches ON learnt < r GROUP BY ALL) GROUP BY ALL),
closing AS (
  SELECT r, v.close_date AS metric_date, count(*) AS opps_created, count(*) FILTER (lower(v.stage_name) LIKE '%won%') AS opps_won,
         coalesce(sum(v.amount) FILTER (lower(v.stage_name) LIKE '%won%'), 0) AS revenue_won
  FROM (SELECT r, opp_id, arg_max(v, (saved_at, version_id)) AS v FROM mornings JOIN opportunity_versions v ON saved_at < r GROUP BY ALL)
  GROUP BY ALL),
reports AS (
  SELECT metric_date, r, coalesce(leads_engaged, 0) AS le, coalesce(opps_created, 0) AS oc, coalesce(opps_won, 0) AS ow,
         coalesce(revenue_won, 0) AS rw
  FROM days JOIN mornings ON r > metric_date LEFT JOIN engaged USING (metric_date, r) LEFT JOIN closing USING (metric_date, r)),
ends AS (
  SELECT metric_date, arg_min((le, oc, ow, rw), r) AS a, arg_max((le, oc, ow, rw), r) AS z FROM reports GROUP BY ALL)
SELECT metric_date, a[1], z[1], a[2], z[2], a[3], z[3], a[4], z[4],
       coalesce(max(r) FILTER ((le, oc, ow, rw) IS DISTINCT FROM z) + 1, metric_date + 1) AS settled_on
FROM reports JOIN ends USING (metric_date) GROUP BY metric_date, a, z
