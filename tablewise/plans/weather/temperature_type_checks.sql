-- The raw values that do not convert.
SELECT column_name, raw_value, count(*) AS n_rows, count(DISTINCT station) AS n_stations
FROM (
    SELECT 'valid_at' AS column_name, nullif(valid_at, '') AS raw_value, station
    FROM temperatures
    WHERE (strftime(try_strptime(valid_at, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = valid_at) IS NOT TRUE
    UNION ALL
    SELECT 'tmpf', tmpf, station FROM temperatures
    WHERE tmpf <> '' AND NOT regexp_full_match(tmpf, '-?[0-9]+(\.[0-9]+)?')
)
GROUP BY ALL
