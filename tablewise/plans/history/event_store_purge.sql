-- The events that each run and each declared asset has without those of the canceled runs.
WITH kept AS (
    SELECT id, run_id, asset_key FROM event_logs ANTI JOIN (FROM runs WHERE status = 'CANCELED') USING (run_id)
)
SELECT 'run' AS lookup_kind, run_id AS lookup_key, count(*) AS n_events, max(id) AS last_id FROM kept GROUP BY run_id
UNION ALL
SELECT 'asset', asset_key, count(*), max(id) FROM kept SEMI JOIN asset_nodes USING (asset_key) GROUP BY asset_key
