-- Each station's daily summary.
-- uses: good_readings, reading_days
SELECT partition_key, station, count(*) AS n_readings,
    min(temperature_f) AS min_f, max(temperature_f) AS max_f, avg(temperature_f) AS mean_f
FROM reading_days JOIN good_readings ON reading_date = partition_day
GROUP BY ALL
