-- Each job's runs and recent failures.
SELECT job_name, count(*) AS n_runs, count(*) FILTER (matching) AS n_matching,
    max(create_timestamp) FILTER (matching) AS last_matching_at
FROM (SELECT *, status = 'FAILURE' AND create_timestamp >= TIMESTAMP '2024-03-15' AS matching FROM runs)
GROUP BY job_name
