-- Rows per window of six calendars. A zoned tick is the last moment of its day that shows its time or, in a clock
-- gap, the first that shows a later one.
-- uses: typed_readings
WITH times AS (SELECT reading_ts AS ts FROM typed_readings WHERE reading_ts IS NOT NULL),
zoned(calendar_name, tz, at_time, on_day) AS (
    VALUES ('daily_north', 'America/Chicago', TIME '02:30:00', NULL),
        ('daily_south', 'Australia/Sydney', TIME '02:30:00', NULL),
        ('monthly', 'Europe/Berlin', TIME '06:00:00', 15)
),
moments AS (
    SELECT DISTINCT unnest(generate_series(first_day - INTERVAL 35 DAY, first_day + INTERVAL 70 DAY,
        INTERVAL 30 MINUTE))
        AS moment
    FROM (SELECT DISTINCT date_trunc('month', ts) AS first_day FROM times)
),
ticks AS (
    SELECT calendar_name, strftime(shown, '%Y-%m-%d') AS partition_key,
        coalesce(max(moment) FILTER (CAST(shown AS TIME) = at_time), min(moment)) AS tick
    FROM (SELECT *, timezone(tz, timezone('UTC', moment)) AS shown FROM zoned, moments)
    WHERE CAST(shown AS TIME) >= at_time AND day(shown) = coalesce(on_day, day(shown))
    GROUP BY 1, 2
),
windows AS (SELECT *, lead(tick) OVER (PARTITION BY calendar_name ORDER BY tick) AS next_tick FROM ticks),
placed(calendar_name, window_start, partition_key, window_end) AS (
    SELECT calendar_name, tick, partition_key, next_tick FROM times JOIN windows ON ts >= tick AND ts < next_tick
    UNION ALL
    SELECT 'hourly', date_trunc('hour', ts - INTERVAL 15 MINUTE) + INTERVAL 15 MINUTE AS tick,
        strftime(tick, '%Y-%m-%d-%H:%M'), tick + INTERVAL 1 HOUR
    FROM times
    UNION ALL
    SELECT 'end_closed', date_trunc('hour', ts - INTERVAL 1 SECOND) AS tick,
        strftime(tick, '%Y-%m-%d-%H:%M'), tick + INTERVAL 1 HOUR
    FROM times
    UNION ALL
    SELECT 'weekly', date_trunc('day', ts) - to_days(dayofweek(ts)) AS tick,
        strftime(tick, '%Y-%m-%d'), tick + INTERVAL 7 DAY
    FROM times
)
SELECT calendar_name, partition_key, window_start, window_end, count(*) AS n_rows FROM placed GROUP BY ALL
