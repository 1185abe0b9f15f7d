-- Each station's readings and record high from the first day through each day.
-- uses: good_readings, reading_days
SELECT partition_key, station, count(*) AS total_readings, max(temperature_f) AS record_high_f
FROM reading_days JOIN good_readings ON reading_date BETWEEN DATE '2024-03-01' AND partition_day
GROUP BY ALL
