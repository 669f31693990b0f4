WITH acts AS (
  SELECT coalesce(r.rep_id, -1) AS rep_id, min(activity_ts) AS a, max(activity_ts) AS z
  FROM activities x LEFT JOIN reps r ON r.rep_id = x.rep_id GROUP BY 1)
SELECT rep_id, rep_name, CAST(a AS date) AS first_active_on, CAST(z AS date) AS last_active_on
FROM (SELECT rep_id, rep_name FROM reps UNION ALL SELECT -1, 'Unassigned') LEFT JOIN acts USING (rep_id)
