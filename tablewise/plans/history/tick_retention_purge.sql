-- All ticks but the skipped sensor ticks that are over a week old.
SELECT id, instigator, tick_type, status, ts
FROM job_ticks
WHERE NOT (tick_type = 'SENSOR' AND status = 'SKIPPED' AND ts < TIMESTAMP '2024-04-08')
