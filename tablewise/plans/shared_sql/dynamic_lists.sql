-- The keys with an ADD that no DELETE follows, in the order of the first such ADD.
WITH requests AS (
    SELECT id, generate_subscripts(partition_requests, 1) AS pos, unnest(partition_requests, recursive := true)
    FROM job_ticks
    WHERE status = 'SUCCESS'
),
lasting AS (
    SELECT * FROM requests
    WHERE partitions_def IS NOT NULL AND partition_key IS NOT NULL AND request_type IN ('ADD', 'DELETE')
    QUALIFY bool_and(request_type = 'ADD') OVER (PARTITION BY partitions_def, partition_key ORDER BY id DESC, pos DESC)
)
SELECT partitions_def, partition_key,
    CAST(row_number() OVER (PARTITION BY partitions_def ORDER BY min([id, pos])) - 1 AS INT) AS ordinal,
        min(id) AS added_by
FROM lasting
GROUP BY partitions_def, partition_key
