-- The rows of the five tables that belong to no old finished run.
WITH old_runs AS (
    SELECT run_id FROM runs
    WHERE status IN ('SUCCESS', 'FAILURE', 'CANCELED') AND create_timestamp < TIMESTAMP '2024-03-16'
),
kept_events AS (SELECT * FROM event_logs ANTI JOIN old_runs USING (run_id))
SELECT 'runs' AS table_name, CAST(id AS VARCHAR) AS row_key FROM runs ANTI JOIN old_runs USING (run_id)
UNION ALL
SELECT 'run_tags', CAST(id AS VARCHAR) FROM run_tags ANTI JOIN old_runs USING (run_id)
UNION ALL
SELECT 'event_logs', CAST(id AS VARCHAR) FROM kept_events
UNION ALL
SELECT 'asset_event_tags', CAST(id AS VARCHAR) FROM asset_event_tags
WHERE event_id NOT IN (SELECT id FROM event_logs SEMI JOIN old_runs USING (run_id))
UNION ALL
SELECT DISTINCT 'asset_keys', asset_key FROM kept_events WHERE asset_key IS NOT NULL
