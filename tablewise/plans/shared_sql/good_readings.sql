-- The readings with a station, a time and a temperature.
-- uses: typed_readings
SELECT *, CAST(reading_ts AS DATE) AS reading_date
FROM typed_readings
WHERE station IS NOT NULL AND reading_ts IS NOT NULL AND temperature_f IS NOT NULL
