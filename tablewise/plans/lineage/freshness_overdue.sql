-- How overdue each time-only or root asset is.
-- uses: unbroken_windows, root_assets, due_times
WITH own_times AS (
    SELECT asset_key, max(window_end) AS data_time
    FROM shaped_assets LEFT JOIN unbroken_windows USING (asset_key)
    WHERE shape = 'time' AND NOT is_source
    GROUP BY asset_key
    UNION ALL
    SELECT asset_key, arg_max(ts, id) FROM root_assets LEFT JOIN live_writes USING (asset_key) GROUP BY asset_key
)
SELECT asset_key, data_time, due_at, CASE WHEN data_time IS NOT NULL
    THEN greatest(date_diff('microsecond', data_time, due_at) / 6e7 - max_lag_minutes, 0) END AS minutes_overdue
FROM own_times JOIN due_times USING (asset_key)
WHERE evaluated_at = TIMESTAMP '2024-04-15'
