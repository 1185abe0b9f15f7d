-- The logged keys of time-only assets.
-- uses: shaped_assets, asset_windows
SELECT k.asset_key, k.partition_key, w.time_key IS NOT NULL AS is_valid, w.window_start, w.window_end,
    earlier.time_key AS previous_key, later.time_key AS next_key
FROM (
    SELECT DISTINCT asset_key, partition_key
    FROM event_logs JOIN shaped_assets USING (asset_key)
    WHERE shape = 'time' AND partition_key IS NOT NULL
) k
LEFT JOIN asset_windows w ON w.asset_key = k.asset_key AND w.time_key = k.partition_key
LEFT JOIN asset_windows earlier ON earlier.asset_key = k.asset_key AND earlier.window_no = w.window_no - 1
LEFT JOIN asset_windows later ON later.asset_key = k.asset_key AND later.window_no = w.window_no + 1
