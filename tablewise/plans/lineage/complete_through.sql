-- The end of each time-only asset's unbroken run of filled windows.
-- uses: unbroken_windows
SELECT asset_key, max(window_end) AS complete_now,
    max(window_end) FILTER (reached_by <= (SELECT max(id) FROM event_logs WHERE ts < TIMESTAMP '2024-03-20'))
        AS complete_at_cursor
FROM shaped_assets LEFT JOIN unbroken_windows USING (asset_key)
WHERE shape = 'time'
GROUP BY asset_key
