-- Each step's status, times and attempts.
WITH events AS (
    SELECT *, event_type IN ('STEP_SUCCESS', 'STEP_FAILURE', 'STEP_SKIPPED') AS ends,
        max(id) FILTER (event_type = 'STEP_START') OVER (PARTITION BY run_id, step_key) AS last_start
    FROM event_logs
    WHERE step_key <> '' AND (
        ends OR event_type IN ('STEP_START', 'STEP_RESTARTED', 'ASSET_MATERIALIZATION', 'STEP_EXPECTATION_RESULT')
    )
)
SELECT run_id, step_key,
    coalesce(replace(arg_max(event_type, id) FILTER (ends), 'STEP_', ''), 'IN_PROGRESS') AS status,
    max(ts) FILTER (id = last_start) AS started_at,
    arg_max(ts, id) FILTER (ends) AS ended_at,
    CAST(nullif(count(*) FILTER (
        id = last_start OR (event_type = 'STEP_RESTARTED' AND coalesce(id > last_start, true))
    ), 0) AS INT) AS attempts,
    count(*) FILTER (event_type = 'ASSET_MATERIALIZATION') AS materializations,
    count(*) FILTER (event_type = 'STEP_EXPECTATION_RESULT') AS expectations
FROM events
GROUP BY run_id, step_key
