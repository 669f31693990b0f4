-- Rows before and after keeping one row per key in the four deduplicated tables.
SELECT 'leads' AS table_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(count(DISTINCT lead_id) AS BIGINT) AS rows_after FROM leads
UNION ALL SELECT 'activities', count(*), count(DISTINCT activity_id) FROM activities
UNION ALL SELECT 'opportunities', count(*), count(DISTINCT opp_id) FROM opportunities
UNION ALL SELECT 'stage_history', count(*), count(DISTINCT change_id) FROM stage_history
