-- Leads owned and interactions recorded on them per owning rep, idle reps included.
WITH ni AS (SELECT lead_id, count(interaction_id) AS n FROM interactions GROUP BY 1),
owned AS (
  SELECT CASE WHEN r.rep_id IS NULL THEN CAST(-1 AS BIGINT) ELSE r.rep_id END AS rep_id,
         CASE WHEN r.rep_id IS NULL THEN 'Unassigned' ELSE r.rep_name END AS rep_name,
         1 AS n_rows, coalesce(ni.n, 0) AS interactions
  FROM leads l LEFT JOIN reps r ON r.rep_id = l.rep_id LEFT JOIN ni ON ni.lead_id = l.lead_id
),
t AS (
  SELECT rep_id, rep_name, sum(n_rows) AS leads, sum(interactions) AS interactions FROM (
    SELECT rep_id, rep_name, n_rows, interactions FROM owned
    UNION ALL SELECT rep_id, rep_name, 0, 0 FROM reps) u
  GROUP BY 1, 2
)
SELECT rep_id, rep_name, CAST(leads AS BIGINT) AS leads, CAST(interactions AS BIGINT) AS interactions,
       CASE WHEN leads > 0 THEN CAST(sign(interactions) * ((20000 * CAST(abs(interactions) AS HUGEINT) + leads) // (2 * CAST(leads AS HUGEINT))) / 10000 AS DECIMAL(12,4)) END AS interactions_per_lead
FROM t
