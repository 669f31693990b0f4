-- Every raw spelling of the coded text columns with count, normal form and won/lost flags.
SELECT 'leads' AS table_name, 'status' AS column_name, status AS raw_value, CAST(count(*) AS BIGINT) AS n_rows, array_to_string(list_transform(string_split(lower(trim(status)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS normalized, CAST(NULL AS BOOLEAN) AS is_won, CAST(NULL AS BOOLEAN) AS is_lost FROM leads GROUP BY status
UNION ALL
SELECT 'leads' AS table_name, 'lead_source' AS column_name, lead_source AS raw_value, CAST(count(*) AS BIGINT) AS n_rows, array_to_string(list_transform(string_split(lower(trim(lead_source)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS normalized, CAST(NULL AS BOOLEAN) AS is_won, CAST(NULL AS BOOLEAN) AS is_lost FROM leads GROUP BY lead_source
UNION ALL
SELECT 'activities' AS table_name, 'activity_type' AS column_name, activity_type AS raw_value, CAST(count(*) AS BIGINT) AS n_rows, array_to_string(list_transform(string_split(lower(trim(activity_type)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS normalized, CAST(NULL AS BOOLEAN) AS is_won, CAST(NULL AS BOOLEAN) AS is_lost FROM activities GROUP BY activity_type
UNION ALL
SELECT 'opportunities' AS table_name, 'stage_name' AS column_name, stage_name AS raw_value, CAST(count(*) AS BIGINT) AS n_rows, array_to_string(list_transform(string_split(lower(trim(stage_name)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS normalized, coalesce(stage_name ILIKE '%won%', false) AS is_won, coalesce(stage_name ILIKE '%lost%', false) AS is_lost FROM opportunities GROUP BY stage_name
UNION ALL
SELECT 'interactions' AS table_name, 'channel' AS column_name, channel AS raw_value, CAST(count(*) AS BIGINT) AS n_rows, array_to_string(list_transform(string_split(lower(trim(channel)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS normalized, CAST(NULL AS BOOLEAN) AS is_won, CAST(NULL AS BOOLEAN) AS is_lost FROM interactions GROUP BY channel
UNION ALL
SELECT 'stage_history' AS table_name, 'stage_name' AS column_name, stage_name AS raw_value, CAST(count(*) AS BIGINT) AS n_rows, array_to_string(list_transform(string_split(lower(trim(stage_name)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS normalized, CAST(NULL AS BOOLEAN) AS is_won, CAST(NULL AS BOOLEAN) AS is_lost FROM stage_history GROUP BY stage_name
