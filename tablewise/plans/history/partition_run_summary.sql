-- The latest run of each partition of every job.
-- uses: asset_partitions
SELECT job_name, partition_key, run_id, coalesce(r.status, 'NOT_STARTED') AS status,
    CASE WHEN start_time NOT IN (0, 'NaN'::DOUBLE) AND end_time NOT IN (0, 'NaN'::DOUBLE) THEN end_time - start_time END
        AS duration_seconds,
    count(*) OVER (PARTITION BY job_name, coalesce(r.status, 'NOT_STARTED')) AS n_same_status
FROM (
    SELECT DISTINCT job_name, partition_key
    FROM asset_partitions JOIN asset_nodes USING (asset_key)
    WHERE job_name IS NOT NULL AND shape <> 'unpartitioned'
)
LEFT JOIN (FROM runs QUALIFY id = max(id) OVER (PARTITION BY job_name, partition_key)) r USING (job_name, partition_key)
