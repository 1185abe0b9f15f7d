-- Each run's counts and lifecycle times.
SELECT run_id,
    count(*) FILTER (event_type = 'STEP_SUCCESS') AS steps_succeeded,
    count(*) FILTER (event_type = 'STEP_FAILURE') AS steps_failed,
    count(*) FILTER (event_type = 'ASSET_MATERIALIZATION') AS materializations,
    count(*) FILTER (event_type = 'STEP_EXPECTATION_RESULT') AS expectations,
    max(ts) FILTER (event_type = 'RUN_ENQUEUED') AS enqueued_at,
    max(ts) FILTER (event_type = 'RUN_STARTING') AS launched_at,
    max(ts) FILTER (event_type = 'RUN_START') AS started_at,
    coalesce(
        max(ts) FILTER (event_type = 'RUN_SUCCESS'),
        max(ts) FILTER (event_type = 'RUN_FAILURE'),
        max(ts) FILTER (event_type = 'RUN_CANCELED')
    ) AS ended_at
FROM event_logs
GROUP BY run_id
