-- How overdue each asset with a policy is, by its traced data time.
-- uses: data_times, due_times
SELECT asset_key, data_time, due_at, CASE WHEN data_time IS NOT NULL
    THEN greatest(date_diff('microsecond', data_time, due_at) / 6e7 - max_lag_minutes, 0) END AS minutes_overdue
FROM data_times JOIN due_times USING (asset_key)
WHERE evaluated_at = TIMESTAMP '2024-04-15'
