WITH won AS (
    SELECT row_number() OVER () AS deal, lead_id, close_date, CAST(coalesce(amount, 0) AS DOUBLE) AS amount
    FROM opportunities WHERE close_date IS NOT NULL AND contains(lower(stage_name), 'won')
), pairs AS (
    SELECT deal, amount / count(*) OVER (PARTITION BY deal) AS part, coalesce(nullif(lower(trim(channel)), ''), 'unknown') AS channel
    FROM won JOIN interactions i ON i.lead_id = won.lead_id AND CAST(interaction_ts AS DATE) <= close_date
)
SELECT channel, count(DISTINCT deal) AS deals, count(*) AS touches, sum(part) AS revenue FROM pairs GROUP BY channel
UNION ALL
SELECT 'none', count(*), 0, sum(amount) FROM won WHERE deal NOT IN (SELECT deal FROM pairs) HAVING count(*) > 0
