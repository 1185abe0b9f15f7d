-- The runs whose latest lifecycle event gives another status than the stored one.
SELECT run_id, r.status AS old_status,
    CASE event_type WHEN 'RUN_ENQUEUED' THEN 'QUEUED' WHEN 'RUN_START' THEN 'STARTED'
        ELSE event_type[5:] END AS new_status,
    e.id AS event_id, e.ts AS event_ts
FROM runs r JOIN event_logs e USING (run_id)
WHERE event_type IN (
    'RUN_ENQUEUED', 'RUN_STARTING', 'RUN_START', 'RUN_SUCCESS', 'RUN_FAILURE', 'RUN_CANCELING', 'RUN_CANCELED'
)
QUALIFY e.id = max(e.id) OVER (PARTITION BY run_id) AND old_status <> new_status
