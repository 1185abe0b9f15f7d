-- Runs of one status, told apart by the number of changes before them.
-- uses: partition_statuses
WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY asset_key ORDER BY ordinal) AS changes
    FROM partition_statuses
    WHERE shape = 'time'
)
SELECT asset_key, arg_min(partition_key, ordinal) AS first_key, arg_max(partition_key, ordinal) AS last_key, status,
    min(window_start) AS range_start, max(window_end) AS range_end
FROM (SELECT *, count(*) FILTER (changes) OVER (PARTITION BY asset_key ORDER BY ordinal) AS run_no FROM marked)
WHERE status IS NOT NULL
GROUP BY asset_key, status, run_no
