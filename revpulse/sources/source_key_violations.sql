-- Source key values that are NULL or held by several rows, and whether those rows are copies.
SELECT 'reps' AS table_name, rep_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows, count(DISTINCT t) = 1 AS identical FROM reps t GROUP BY rep_id HAVING count(*) > 1 OR rep_id IS NULL
UNION ALL
SELECT 'accounts' AS table_name, account_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows, count(DISTINCT t) = 1 AS identical FROM accounts t GROUP BY account_id HAVING count(*) > 1 OR account_id IS NULL
UNION ALL
SELECT 'leads' AS table_name, lead_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows, count(DISTINCT t) = 1 AS identical FROM leads t GROUP BY lead_id HAVING count(*) > 1 OR lead_id IS NULL
UNION ALL
SELECT 'activities' AS table_name, activity_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows, count(DISTINCT t) = 1 AS identical FROM activities t GROUP BY activity_id HAVING count(*) > 1 OR activity_id IS NULL
UNION ALL
SELECT 'opportunities' AS table_name, opp_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows, count(DISTINCT t) = 1 AS identical FROM opportunities t GROUP BY opp_id HAVING count(*) > 1 OR opp_id IS NULL
UNION ALL
SELECT 'interactions' AS table_name, interaction_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows, count(DISTINCT t) = 1 AS identical FROM interactions t GROUP BY interaction_id HAVING count(*) > 1 OR interaction_id IS NULL
UNION ALL
SELECT 'stage_history' AS table_name, change_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows, count(DISTINCT t) = 1 AS identical FROM stage_history t GROUP BY change_id HAVING count(*) > 1 OR change_id IS NULL
