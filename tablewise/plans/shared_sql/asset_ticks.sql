-- Each asset's ticks, well beyond its windows on both sides. The one that opens its first window is number 0.
WITH calendars AS (
    SELECT
        asset_key, grain, start_date,
        coalesce(tz_name, 'UTC') AS tz,
        coalesce(minute_offset, 0) AS at_minute,
        coalesce(hour_offset, 0) AS at_hour,
        coalesce(day_offset, CASE grain WHEN 'monthly' THEN 1 ELSE 0 END) AS on_day,
        CASE grain WHEN 'weekly' THEN 7 WHEN 'monthly' THEN 62 ELSE 1 END * (3 + abs(coalesce(end_offset, 0)) + (
            SELECT coalesce(max(greatest(abs(start_shift), abs(end_shift))), 0) FROM asset_deps WHERE child = asset_key
        )) AS spare_days
    FROM asset_nodes
    WHERE grain IS NOT NULL AND start_date IS NOT NULL
),
days AS (
    SELECT *, unnest(generate_series(
        start_date - spare_days, greatest(start_date, DATE '2024-04-15') + spare_days, INTERVAL 1 DAY
    )) AS midnight
    FROM calendars
),
local_times AS (
    SELECT asset_key, grain, start_date, tz,
        midnight + to_minutes(at_minute) + to_hours(unnest(CASE grain WHEN 'hourly' THEN range(24) ELSE [at_hour] END))
            AS local_time
    FROM days
    WHERE CASE grain WHEN 'weekly' THEN dayofweek(midnight) = on_day WHEN 'monthly' THEN day(midnight) = on_day
        ELSE true END
),
-- The instants that a local time would be under the zone's offsets of two days before and two days after it.
candidates AS (
    SELECT *, [
        local_time - to_seconds(date_diff('second', probe, timezone(tz, timezone('UTC', probe))))
        FOR probe IN [local_time - INTERVAL 2 DAY, local_time + INTERVAL 2 DAY]
    ] AS guesses
    FROM local_times
),
matched AS (
    SELECT *, [guess FOR guess IN guesses IF timezone(tz, timezone('UTC', guess)) = local_time] AS hits FROM candidates
),
instants AS (
    SELECT DISTINCT asset_key, grain, start_date, tz, CASE
        WHEN grain = 'hourly' THEN list_min(hits)
        WHEN len(hits) > 0 THEN list_max(hits)
        ELSE list_min([
            moment FOR moment IN generate_series(list_min(guesses), list_max(guesses), INTERVAL 1 MINUTE)
            IF timezone(tz, timezone('UTC', moment)) >= local_time
        ])
    END AS tick
    FROM matched
)
SELECT
    asset_key,
    tick,
    strftime(timezone(tz, timezone('UTC', tick)), '%Y-%m-%d-%H:%M')[:CASE grain WHEN 'hourly' THEN 16 ELSE 10 END]
        AS time_key,
    row_number() OVER (PARTITION BY asset_key ORDER BY tick) - 1
        - count(*) FILTER (timezone(tz, timezone('UTC', tick)) < start_date) OVER (PARTITION BY asset_key) AS tick_no
FROM instants
WHERE tick IS NOT NULL
