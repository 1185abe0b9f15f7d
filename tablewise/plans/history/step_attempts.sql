-- The interval of each closed attempt.
WITH closings AS (
    SELECT run_id, step_key, id, ts, event_type <> 'STEP_UP_FOR_RETRY' AS is_final
    FROM event_logs
    WHERE step_key <> '' AND event_type IN ('STEP_UP_FOR_RETRY', 'STEP_SUCCESS', 'STEP_FAILURE', 'STEP_SKIPPED')
    QUALIFY NOT is_final OR id = max(id) OVER (PARTITION BY run_id, step_key, is_final)
)
SELECT c.run_id, c.step_key,
    CAST(row_number() OVER (PARTITION BY c.run_id, c.step_key ORDER BY c.is_final, c.id) AS INT) AS attempt_no,
    coalesce(
        arg_max(e.ts, e.id) FILTER (e.event_type = 'STEP_RESTARTED' AND (c.is_final OR e.id < c.id)),
        arg_max(e.ts, e.id) FILTER (e.event_type = 'STEP_START')
    ) AS started_at,
    c.ts AS ended_at
FROM closings c JOIN event_logs e USING (run_id, step_key)
GROUP BY c.run_id, c.step_key, c.is_final, c.id, c.ts
