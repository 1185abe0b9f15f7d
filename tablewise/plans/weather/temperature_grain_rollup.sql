-- Each station's readings per day, whole week and trailing week.
-- uses: good_readings, reading_days
WITH spans(grain, partition_key, first_day, last_day) AS (
    SELECT 'daily', partition_key, partition_day, partition_day FROM reading_days
    UNION ALL
    SELECT 'weekly', partition_key, partition_day, partition_day + 6
    FROM reading_days
    WHERE dayofweek(partition_day) = 0 AND partition_day + 6 <= DATE '2024-04-14'
    UNION ALL
    SELECT 'trailing_7', partition_key, greatest(partition_day - 6, DATE '2024-03-01'), partition_day FROM reading_days
)
SELECT grain, partition_key, station, count(DISTINCT date_trunc('hour', reading_ts)) AS n_hours, count(*) AS n_readings,
    min(temperature_f) AS min_f, max(temperature_f) AS max_f
FROM spans JOIN good_readings ON reading_date BETWEEN first_day AND last_day
GROUP BY ALL
