-- The most pressing status between each two boundaries of a job's runs, with equal neighbours merged.
WITH spans AS (
    SELECT job_name, CASE WHEN status IN ('SUCCESS', 'FAILURE', 'CANCELED') THEN status ELSE 'RUNNING' END AS shown,
        max(ts) FILTER (event_type = 'RUN_START') AS started_at,
        CASE WHEN shown = 'RUNNING' THEN TIMESTAMP '2024-04-15' ELSE coalesce(
            max(ts) FILTER (event_type = 'RUN_SUCCESS'),
            max(ts) FILTER (event_type = 'RUN_FAILURE'),
            max(ts) FILTER (event_type = 'RUN_CANCELED')
        ) END AS ended_at
    FROM runs JOIN event_logs USING (run_id)
    GROUP BY run_id, job_name, status
),
pieces AS (
    SELECT job_name, moment, lead(moment) OVER (PARTITION BY job_name ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT job_name, unnest([started_at, ended_at]) AS moment FROM spans WHERE started_at < ended_at)
),
coloured AS (
    SELECT p.job_name, moment, next_moment,
        arg_min(shown, list_position(['FAILURE', 'CANCELED', 'RUNNING', 'SUCCESS'], shown)) AS status,
        status IS DISTINCT FROM lag(status) OVER (PARTITION BY p.job_name ORDER BY moment) AS changes
    FROM pieces p LEFT JOIN spans s ON s.job_name = p.job_name AND started_at <= moment AND moment < ended_at
    GROUP BY p.job_name, moment, next_moment
)
SELECT job_name, status, min(moment) AS range_start, max(next_moment) AS range_end
FROM (SELECT *, count(*) FILTER (changes) OVER (PARTITION BY job_name ORDER BY moment) AS run_no FROM coloured)
WHERE status IS NOT NULL
GROUP BY job_name, status, run_no
