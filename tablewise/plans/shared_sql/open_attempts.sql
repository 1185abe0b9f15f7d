-- The latest planned write of each asset and key, unless the latest write is by the same run.
-- uses: live_events
WITH latest AS (
    SELECT asset_key, partition_key, event_type, run_id, id
    FROM live_events
    WHERE asset_key IS NOT NULL AND partition_key IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY asset_key, partition_key, event_type)
)
SELECT asset_key, partition_key, run_id, id AS event_id
FROM (FROM latest WHERE event_type = 'ASSET_MATERIALIZATION_PLANNED')
ANTI JOIN (FROM latest WHERE event_type = 'ASSET_MATERIALIZATION') USING (asset_key, partition_key, run_id)
