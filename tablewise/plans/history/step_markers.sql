-- The latest start and end of each marker.
-- uses: event_bodies
SELECT run_id, step_key, document ->> side AS marker,
    arg_max(ts, id) FILTER (side = 'marker_start') AS started_at,
    arg_max(ts, id) FILTER (side = 'marker_end') AS ended_at
FROM (SELECT *, unnest(['marker_start', 'marker_end']) AS side FROM event_logs JOIN event_bodies USING (id))
WHERE step_key <> '' AND json_type(document -> side) = 'VARCHAR' AND marker <> '' AND event_type IN (
    'ENGINE_EVENT', 'STEP_WORKER_STARTING', 'STEP_WORKER_STARTED',
    'RESOURCE_INIT_STARTED', 'RESOURCE_INIT_SUCCESS', 'RESOURCE_INIT_FAILURE'
)
GROUP BY ALL
