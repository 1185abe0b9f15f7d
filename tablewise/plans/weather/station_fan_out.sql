-- Neighbouring reading times that are more than a day apart.
-- uses: good_readings
SELECT station, lag(reading_ts) OVER (PARTITION BY station ORDER BY reading_ts) AS gap_start, reading_ts AS gap_end,
    date_diff('minute', gap_start, gap_end) AS gap_minutes
FROM (SELECT DISTINCT station, reading_ts FROM good_readings)
QUALIFY gap_minutes > 24 * 60
