-- The status of each partition of the partitioned assets; null if it is missing.
-- uses: filled_partitions, open_attempts
SELECT p.*, CASE
    WHEN r.status = 'FAILURE' THEN 'FAILED'
    WHEN a.run_id IS NOT NULL AND coalesce(r.status, '') NOT IN ('SUCCESS', 'CANCELED') THEN 'MATERIALIZING'
    WHEN p.filled_by IS NOT NULL THEN 'MATERIALIZED'
END AS status
FROM filled_partitions p
LEFT JOIN open_attempts a USING (asset_key, partition_key)
LEFT JOIN runs r ON r.run_id = a.run_id
