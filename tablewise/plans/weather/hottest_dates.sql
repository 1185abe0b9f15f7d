-- Each station's ten hottest dates.
-- uses: good_readings
SELECT station, CAST(row_number() OVER (PARTITION BY station ORDER BY high_f DESC, reading_date) AS INT) AS place,
    reading_date, high_f
FROM (SELECT station, reading_date, max(temperature_f) AS high_f FROM good_readings GROUP BY ALL)
QUALIFY place <= 10
