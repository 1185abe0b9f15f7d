-- Each step's last settled status in each partition of its job, and the step's shares of failures.
WITH ordered_runs AS (
    SELECT run_id, job_name, partition_key, row_number() OVER (
        PARTITION BY job_name, partition_key
        ORDER BY CASE WHEN start_time IS NULL OR isnan(start_time) THEN 0 ELSE start_time END DESC, id DESC
    ) AS age
    FROM runs
    WHERE partition_key IS NOT NULL
),
steps AS (
    SELECT run_id, job_name, partition_key, age, step_key,
        arg_max(event_type[6:], id) FILTER (event_type IN ('STEP_SUCCESS', 'STEP_FAILURE', 'STEP_SKIPPED')) AS status
    FROM (SELECT * EXCLUDE (partition_key) FROM event_logs) JOIN ordered_runs USING (run_id)
    WHERE step_key <> '' AND event_type IN (
        'STEP_SUCCESS', 'STEP_FAILURE', 'STEP_SKIPPED', 'STEP_START', 'STEP_RESTARTED', 'ASSET_MATERIALIZATION',
        'STEP_EXPECTATION_RESULT'
    )
    GROUP BY ALL
),
settled AS (
    SELECT * FROM steps WHERE status IN ('SUCCESS', 'FAILURE')
    QUALIFY age = min(age) OVER (PARTITION BY job_name, partition_key, step_key)
),
matrix AS (
    SELECT job_name, partition_key, step_key,
        coalesce(status || CASE age WHEN 1 THEN '' ELSE '-MISSING' END, 'MISSING') AS outcome, run_id
    FROM (SELECT DISTINCT job_name, partition_key FROM ordered_runs)
    JOIN (SELECT DISTINCT job_name, step_key FROM steps) USING (job_name)
    LEFT JOIN settled USING (job_name, partition_key, step_key)
)
SELECT *,
    CAST(floor(100 * count(*) FILTER (outcome LIKE 'FAILURE%') OVER step / count(*) OVER step + 0.5) AS INT)
        AS failure_pct,
    CAST(floor(100 * count(*) FILTER (outcome = 'FAILURE') OVER step / count(*) OVER step + 0.5) AS INT)
        AS final_failure_pct
FROM matrix
WINDOW step AS (PARTITION BY job_name, step_key)
