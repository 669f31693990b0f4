-- Share of leads created in the default window that reached (and won) an opportunity, per source.
WITH c AS (
  SELECT lead_id, CASE WHEN n IS NULL OR n = '' OR n = 'Unknown' THEN 'Unknown' ELSE n END AS lead_source
  FROM (SELECT *, array_to_string(list_transform(string_split(lower(trim(lead_source)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS n FROM leads)
  WHERE created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2026-07-01'
),
agg AS (
  SELECT lead_source, count(*) AS n,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM opportunities o WHERE o.lead_id = c.lead_id)) AS conv,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM opportunities o WHERE o.lead_id = c.lead_id AND o.stage_name ILIKE '%won%')) AS won
  FROM c GROUP BY 1
)
SELECT lead_source, CAST(n AS BIGINT) AS leads, CAST(conv AS BIGINT) AS converted_leads, CAST(won AS BIGINT) AS won_leads,
       CAST(sign(conv) * ((20000 * CAST(abs(conv) AS HUGEINT) + n) // (2 * CAST(n AS HUGEINT))) / 10000 AS DECIMAL(9,4)) AS conversion_rate,
       CAST(sign(won) * ((20000 * CAST(abs(won) AS HUGEINT) + n) // (2 * CAST(n AS HUGEINT))) / 10000 AS DECIMAL(9,4)) AS win_rate
FROM agg
