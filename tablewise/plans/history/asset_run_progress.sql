-- Each asset's latest run and how far the asset has come in it.
-- uses: live_events
SELECT l.asset_key, l.run_id, r.status AS run_status, CASE
    WHEN r.status IS NULL OR r.status IN ('SUCCESS', 'FAILURE', 'CANCELED') THEN NULL
    WHEN r.status NOT IN ('STARTED', 'CANCELING') OR count(s.id) = 0 THEN 'UNSTARTED'
    WHEN NOT bool_or(s.event_type IN ('STEP_SUCCESS', 'STEP_FAILURE', 'STEP_SKIPPED')) THEN 'IN_PROGRESS'
END AS progress
FROM (
    SELECT asset_key, op_name, arg_max(run_id, id) AS run_id
    FROM live_events JOIN asset_nodes USING (asset_key)
    WHERE event_type IN ('ASSET_MATERIALIZATION', 'ASSET_MATERIALIZATION_PLANNED')
    GROUP BY asset_key, op_name
) l
LEFT JOIN runs r ON r.run_id = l.run_id
LEFT JOIN event_logs s ON s.run_id = l.run_id AND s.step_key = l.op_name AND s.event_type IN (
    'STEP_START', 'STEP_RESTARTED', 'STEP_SUCCESS', 'STEP_FAILURE', 'STEP_SKIPPED',
    'ASSET_MATERIALIZATION', 'STEP_EXPECTATION_RESULT'
)
GROUP BY l.asset_key, l.run_id, r.status
