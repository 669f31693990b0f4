-- Rows, NULLs and blank text values of every column of the nine CRM tables.
SELECT 'reps' AS table_name, 'rep_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(rep_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM reps
UNION ALL
SELECT 'reps' AS table_name, 'rep_name' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(rep_name) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(rep_name, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM reps
UNION ALL
SELECT 'accounts' AS table_name, 'account_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(account_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'account_name' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(account_name) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(account_name, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM accounts
UNION ALL
SELECT 'leads' AS table_name, 'lead_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(lead_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'rep_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(rep_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'account_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(account_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(created_at) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(status) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(status, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'lead_source' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(lead_source) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(lead_source, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'company' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(company) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(company, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'modified_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(modified_at) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM leads
UNION ALL
SELECT 'activities' AS table_name, 'activity_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(activity_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'lead_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(lead_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'rep_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(rep_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'activity_ts' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(activity_ts) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'activity_type' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(activity_type) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(activity_type, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'subject' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(subject) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(subject, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'logged_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(logged_at) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM activities
UNION ALL
SELECT 'opportunities' AS table_name, 'opp_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(opp_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'lead_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(lead_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'account_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(account_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'amount' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(amount) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'close_date' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(close_date) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'stage' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(stage) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(stage, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'stage_name' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(stage_name) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(stage_name, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'modified_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(modified_at) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM opportunities
UNION ALL
SELECT 'interactions' AS table_name, 'interaction_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(interaction_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'lead_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(lead_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'interaction_ts' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(interaction_ts) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'channel' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(channel) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(channel, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM interactions
UNION ALL
SELECT 'stage_history' AS table_name, 'change_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(change_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM stage_history
UNION ALL
SELECT 'stage_history' AS table_name, 'lead_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(lead_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM stage_history
UNION ALL
SELECT 'stage_history' AS table_name, 'changed_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(changed_at) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM stage_history
UNION ALL
SELECT 'stage_history' AS table_name, 'stage_name' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(stage_name) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(stage_name, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM stage_history
UNION ALL
SELECT 'crm_export_records' AS table_name, 'record_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(record_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM crm_export_records
UNION ALL
SELECT 'crm_export_records' AS table_name, 'object_type' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(object_type) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(object_type, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM crm_export_records
UNION ALL
SELECT 'crm_export_records' AS table_name, 'exported_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(exported_at) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM crm_export_records
UNION ALL
SELECT 'crm_export_records' AS table_name, 'payload' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(payload) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(payload, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM crm_export_records
UNION ALL
SELECT 'refresh_runs' AS table_name, 'run_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(run_id) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM refresh_runs
UNION ALL
SELECT 'refresh_runs' AS table_name, 'metric_date' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(metric_date) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM refresh_runs
UNION ALL
SELECT 'refresh_runs' AS table_name, 'table_name' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(table_name) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(table_name, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM refresh_runs
UNION ALL
SELECT 'refresh_runs' AS table_name, 'started_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(started_at) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM refresh_runs
UNION ALL
SELECT 'refresh_runs' AS table_name, 'finished_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(finished_at) AS BIGINT) AS n_nulls, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS n_blank FROM refresh_runs
UNION ALL
SELECT 'refresh_runs' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(status) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(status, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM refresh_runs
UNION ALL
SELECT 'refresh_runs' AS table_name, 'message' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(message) AS BIGINT) AS n_nulls, CAST(count(*) FILTER (WHERE regexp_full_match(message, '[\t\n\x0B\f\r \p{Z}]*')) AS BIGINT) AS n_blank FROM refresh_runs
