-- The rows of the five child tables of the ticks.
WITH requests AS (
    SELECT id, generate_subscripts(run_requests, 1) AS pos, unnest(run_requests) AS request FROM job_ticks
),
children(table_name, tick_id, pos, sub_pos, label, detail) AS (
    SELECT 'ticks_error_info', id, NULL, NULL, error_info.cls_name, error_info.message
    FROM job_ticks
    WHERE error_info IS NOT NULL
    UNION ALL
    SELECT 'ticks_error_info_stack', id, generate_subscripts(error_info.stack, 1), NULL, unnest(error_info.stack), NULL
    FROM job_ticks
    UNION ALL
    SELECT 'ticks_run_requests', id, pos, NULL, request.run_key, request.job_name FROM requests
    UNION ALL
    SELECT 'ticks_run_requests_tags', id, pos, generate_subscripts(request.tags, 1),
        unnest(request.tags).tag_key, unnest(request.tags).tag_value
    FROM requests
    UNION ALL
    SELECT 'ticks_partition_requests', id, generate_subscripts(partition_requests, 1), NULL,
        unnest(partition_requests).request_type, unnest(partition_requests).partition_key
    FROM job_ticks
)
SELECT * REPLACE (CAST(pos - 1 AS INT) AS pos, CAST(sub_pos - 1 AS INT) AS sub_pos) FROM children
