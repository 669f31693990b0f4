-- Per reference between CRM tables: rows, NULL references and references to nothing.
SELECT 'activities' AS table_name, 'lead_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE lead_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE lead_id IS NOT NULL AND lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)) AS orphan_refs FROM activities
UNION ALL
SELECT 'opportunities', 'lead_id', count(*), count(*) FILTER (WHERE lead_id IS NULL),
       count(*) FILTER (WHERE lead_id IS NOT NULL AND lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)) FROM opportunities
UNION ALL
SELECT 'interactions', 'lead_id', count(*), count(*) FILTER (WHERE lead_id IS NULL),
       count(*) FILTER (WHERE lead_id IS NOT NULL AND lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)) FROM interactions
UNION ALL
SELECT 'stage_history', 'lead_id', count(*), count(*) FILTER (WHERE lead_id IS NULL),
       count(*) FILTER (WHERE lead_id IS NOT NULL AND lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)) FROM stage_history
UNION ALL
SELECT 'activities', 'rep_id', count(*), count(*) FILTER (WHERE rep_id IS NULL),
       count(*) FILTER (WHERE rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM reps WHERE rep_id IS NOT NULL)) FROM activities
UNION ALL
SELECT 'leads', 'rep_id', count(*), count(*) FILTER (WHERE rep_id IS NULL),
       count(*) FILTER (WHERE rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM reps WHERE rep_id IS NOT NULL)) FROM leads
UNION ALL
SELECT 'leads', 'account_id', count(*), count(*) FILTER (WHERE account_id IS NULL),
       count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) FROM leads
UNION ALL
SELECT 'opportunities', 'account_id', count(*), count(*) FILTER (WHERE account_id IS NULL),
       count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) FROM opportunities
