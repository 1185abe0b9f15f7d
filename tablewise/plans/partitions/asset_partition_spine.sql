-- The existing windows of every asset.
-- uses: asset_windows
SELECT asset_key, CAST(window_no AS INT) AS ordinal, time_key AS partition_key, window_start, window_end
FROM asset_windows
