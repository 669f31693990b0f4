-- Per day and stage: occupancy at the end of the day and moves out of the stage.
WITH days AS (
  SELECT CAST(d AS DATE) AS metric_date FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(d)
),
h AS (SELECT lead_id, change_id, changed_at, array_to_string(list_transform(string_split(lower(trim(stage_name)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS stage FROM stage_history WHERE stage_name IS NOT NULL),
o AS (
  SELECT *, lag(stage) OVER (PARTITION BY lead_id ORDER BY changed_at, change_id) AS prev,
         lead(changed_at) OVER (PARTITION BY lead_id ORDER BY changed_at, change_id) AS next_at
  FROM h
),
r AS (
  SELECT *, CASE stage WHEN 'New' THEN 1 WHEN 'Working' THEN 2 WHEN 'Qualified' THEN 3 WHEN 'Converted' THEN 4 END AS rk,
         CASE prev WHEN 'New' THEN 1 WHEN 'Working' THEN 2 WHEN 'Qualified' THEN 3 WHEN 'Converted' THEN 4 END AS prk
  FROM o
),
stages AS (SELECT DISTINCT stage FROM h),
moves AS (
  SELECT CAST(changed_at AS DATE) AS metric_date, prev AS stage, count(*) AS exits,
         count(*) FILTER (WHERE rk > prk) AS fwd, count(*) FILTER (WHERE rk < prk) AS back
  FROM r WHERE prev IS NOT NULL AND stage <> prev GROUP BY 1, 2
),
occ AS (
  SELECT d.metric_date, r.stage, count(*) AS n
  FROM days d JOIN r ON r.changed_at < d.metric_date + INTERVAL 1 DAY
                    AND (r.next_at IS NULL OR r.next_at >= d.metric_date + INTERVAL 1 DAY)
  GROUP BY 1, 2
)
SELECT d.metric_date, s.stage AS stage_name, CAST(coalesce(occ.n, 0) AS INTEGER) AS leads_in_stage,
       CAST(coalesce(m.fwd, 0) AS INTEGER) AS moved_forward, CAST(coalesce(m.back, 0) AS INTEGER) AS moved_backward,
       CAST(coalesce(m.exits, 0) AS INTEGER) AS exited_stage
FROM days d CROSS JOIN stages s
LEFT JOIN occ ON occ.metric_date = d.metric_date AND occ.stage = s.stage
LEFT JOIN moves m ON m.metric_date = d.metric_date AND m.stage = s.stage
