-- The latest write of each asset and key.
-- uses: live_writes
SELECT asset_key, partition_key, max(id) AS event_id, arg_max(run_id, id) AS run_id, arg_max(ts, id) AS ts,
    count(*) AS n_materializations
FROM live_writes
GROUP BY asset_key, partition_key
