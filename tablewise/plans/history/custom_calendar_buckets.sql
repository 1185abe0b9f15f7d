-- Events per window of the business calendar. A tick is the last moment of its day that shows its time or, in a
-- clock gap, the first that shows a later one.
WITH clock AS (
    SELECT moment, timezone('America/Chicago', timezone('UTC', moment)) AS shown
    FROM (
        SELECT DISTINCT unnest(generate_series(monday - INTERVAL 7 DAY, monday + INTERVAL 14 DAY, INTERVAL 30 MINUTE))
            AS moment
        FROM (SELECT DISTINCT date_trunc('week', ts) AS monday FROM event_logs)
    )
),
due AS (
    SELECT *, unnest(CAST(['09:00', '09:30', '17:00', '17:30'] AS TIME[])) AS at_time FROM clock
    WHERE isodow(shown) <= 5
    UNION ALL
    SELECT *, unnest(CAST(['02:30', '09:30'] AS TIME[])) FROM clock
    WHERE day(shown) IN (1, 10, 15) AND month(shown) IN (3, 4)
),
ticks AS (
    SELECT DISTINCT coalesce(max(moment) FILTER (CAST(shown AS TIME) = at_time), min(moment)) AS window_start
    FROM due
    WHERE CAST(shown AS TIME) >= at_time
    GROUP BY CAST(shown AS DATE), at_time
)
SELECT window_start, window_end, count(*) AS n_events, count(DISTINCT run_id) AS n_runs
FROM event_logs
ASOF JOIN (SELECT *, lead(window_start) OVER (ORDER BY window_start) AS window_end FROM ticks) ON ts >= window_start
GROUP BY ALL
