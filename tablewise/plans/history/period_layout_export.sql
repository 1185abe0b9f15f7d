-- Each event's half day, numbered from the earliest.
SELECT id, run_id, ts, time_bucket(INTERVAL 12 HOUR, ts) AS period_start,
    date_diff('hour', min(period_start) OVER (), period_start) // 12 AS period_no
FROM event_logs
