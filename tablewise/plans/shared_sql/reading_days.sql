-- The days that the readings cover.
SELECT CAST(midnight AS DATE) AS partition_day, strftime(midnight, '%Y-%m-%d') AS partition_key
FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-14', INTERVAL 1 DAY) AS days(midnight)
