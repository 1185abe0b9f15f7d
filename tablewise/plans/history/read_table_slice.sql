-- The events of the two slices that have keys.
SELECT 'failures' AS slice_name, id, run_id, ts, partition_key
FROM event_logs
WHERE ts >= TIMESTAMP '2024-03-10' AND ts < TIMESTAMP '2024-03-31' AND event_type IN ('STEP_FAILURE', 'RUN_FAILURE')
UNION ALL
SELECT 'by_expression', id, run_id, ts, partition_key
FROM event_logs
WHERE partition_key[:10] IN ('2024-03-10', '2024-04-07', '2024-04-13')
