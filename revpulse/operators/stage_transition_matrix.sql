-- Status moves dated in the default window per (from, to) pair.
WITH h AS (SELECT lead_id, change_id, changed_at, array_to_string(list_transform(string_split(lower(trim(stage_name)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS stage FROM stage_history WHERE stage_name IS NOT NULL),
o AS (SELECT *, lag(stage) OVER (PARTITION BY lead_id ORDER BY changed_at, change_id) AS prev FROM h)
SELECT prev AS from_stage, stage AS to_stage, CAST(count(*) AS BIGINT) AS n_moves,
       CAST(count(DISTINCT lead_id) AS BIGINT) AS n_leads
FROM o
WHERE prev IS NOT NULL AND stage <> prev
  AND changed_at >= TIMESTAMP '2025-01-01' AND changed_at < TIMESTAMP '2026-07-01'
GROUP BY 1, 2
