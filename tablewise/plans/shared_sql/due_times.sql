-- For each asset with a policy and each UTC midnight, the time by which it was last due.
-- A daily tick is the last moment that shows the due hour or, in a clock gap, the first that shows a later time.
WITH clocks AS (
    SELECT tz, due_hour, moment, timezone(tz, timezone('UTC', moment)) AS shown
    FROM (
        SELECT DISTINCT coalesce(tz_name, 'UTC') AS tz, due_hour,
            unnest(generate_series(TIMESTAMP '2024-02-25', TIMESTAMP '2024-04-18', INTERVAL 15 MINUTE)) AS moment
        FROM (SELECT DISTINCT tz_name, due_hour FROM asset_nodes WHERE due_hour IS NOT NULL)
    )
),
ticks AS (
    SELECT tz, due_hour, coalesce(max(moment) FILTER (hour(shown) = due_hour AND minute(shown) = 0), min(moment))
        AS tick
    FROM clocks
    WHERE hour(shown) >= due_hour
    GROUP BY tz, due_hour, CAST(shown AS DATE)
),
evaluations AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-03-02', TIMESTAMP '2024-04-15', INTERVAL 1 DAY)) AS evaluated_at
    FROM asset_nodes
    WHERE NOT isnan(max_lag_minutes)
)
SELECT e.asset_key, e.max_lag_minutes, e.evaluated_at, coalesce(max(t.tick), e.evaluated_at) AS due_at
FROM evaluations e
LEFT JOIN ticks t ON t.tz = coalesce(e.tz_name, 'UTC') AND t.due_hour = e.due_hour AND t.tick <= e.evaluated_at
GROUP BY e.asset_key, e.max_lag_minutes, e.evaluated_at
