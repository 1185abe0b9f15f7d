-- The events of the first and last failed runs, and the writes of the assets of interest, straight from the log.
-- uses: live_writes
WITH failed_runs AS (
    SELECT run_id FROM runs WHERE status = 'FAILURE'
    QUALIFY least(row_number() OVER (ORDER BY id), row_number() OVER (ORDER BY id DESC)) <= 5
),
wanted_assets AS (
    SELECT asset_key FROM backfill_targets QUALIFY created_at = max(created_at) OVER ()
    UNION
    SELECT 'core/weather/readings'
)
SELECT 'run' AS lookup_kind, run_id AS lookup_key, id, row_number() OVER (PARTITION BY run_id ORDER BY id) AS place,
    event_type, ts, partition_key, body
FROM event_logs SEMI JOIN failed_runs USING (run_id)
UNION ALL
SELECT 'asset', asset_key, id, row_number() OVER (PARTITION BY asset_key ORDER BY id DESC),
    event_type, ts, partition_key, body
FROM live_writes SEMI JOIN wanted_assets USING (asset_key)
