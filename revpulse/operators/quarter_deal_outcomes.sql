WITH q AS (
    SELECT CAST(d AS DATE) AS quarter_start, CAST(d + INTERVAL 3 MONTH AS DATE) AS quarter_end
    FROM generate_series(DATE '2025-04-01', DATE '2026-04-01', INTERVAL 3 MONTH) t(d)
), v AS (
    SELECT DISTINCT *, coalesce(contains(lower(stage_name), 'won'), false) AS won,
           coalesce(contains(lower(stage_name), 'lost'), false) AS lost
    FROM opportunity_versions
), at_start AS (
    SELECT * FROM q JOIN v ON saved_at < quarter_start
    QUALIFY row_number() OVER (PARTITION BY quarter_start, opp_id ORDER BY saved_at DESC, version_id DESC) = 1
), at_end AS (
    SELECT * FROM q JOIN v ON saved_at < quarter_end
    QUALIFY row_number() OVER (PARTITION BY quarter_start, opp_id ORDER BY saved_at DESC, version_id DESC) = 1
)
SELECT a.quarter_start,
       CASE WHEN b.won THEN 'won' WHEN b.lost THEN 'lost' WHEN b.close_date >= a.quarter_end THEN 'slipped' ELSE 'overdue' END AS outcome,
       count(*) AS deals, CAST(coalesce(sum(a.amount), 0) AS DECIMAL(18,2)) AS amount
FROM at_start a JOIN at_end b USING (quarter_start, opp_id)
WHERE NOT a.won AND NOT a.lost AND a.close_date >= a.quarter_start AND a.close_date < a.quarter_end
GROUP BY ALL
