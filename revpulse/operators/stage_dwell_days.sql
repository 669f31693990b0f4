-- Completed stays per stage whose leaving move falls in the default window.
WITH h AS (SELECT lead_id, change_id, changed_at, array_to_string(list_transform(string_split(lower(trim(stage_name)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS stage FROM stage_history WHERE stage_name IS NOT NULL),
o AS (SELECT *, lag(stage) OVER (PARTITION BY lead_id ORDER BY changed_at, change_id) AS prev FROM h),
steps AS (SELECT * FROM o WHERE prev IS NULL OR stage <> prev),
stays AS (SELECT stage, changed_at,
                 lead(changed_at) OVER (PARTITION BY lead_id ORDER BY changed_at, change_id) AS left_at FROM steps),
agg AS (SELECT stage, count(*) AS n, sum(epoch_us(left_at) - epoch_us(changed_at)) AS us FROM stays
        WHERE left_at >= TIMESTAMP '2025-01-01' AND left_at < TIMESTAMP '2026-07-01' GROUP BY 1)
SELECT stage AS stage_name, CAST(n AS BIGINT) AS exits,
       CAST(sign(us) * ((20000 * CAST(abs(us) AS HUGEINT) + n * CAST(86400000000 AS HUGEINT)) // (2 * n * CAST(86400000000 AS HUGEINT))) / 10000 AS DECIMAL(12,4)) AS avg_days_in_stage
FROM agg
