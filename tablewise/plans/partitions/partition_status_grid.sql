-- Runs of windows with equal statuses, told apart by the number of changes before them.
-- uses: partition_statuses
WITH windows AS (
    SELECT asset_key, window_no, time_key, [
        coalesce(list(static_key ORDER BY static_key) FILTER (status = 'MATERIALIZED'), []),
        coalesce(list(static_key ORDER BY static_key) FILTER (status = 'FAILED'), []),
        coalesce(list(static_key ORDER BY static_key) FILTER (status = 'MATERIALIZING'), [])
    ] AS lists
    FROM partition_statuses
    WHERE shape = 'two_dimensional'
    GROUP BY asset_key, window_no, time_key
),
marked AS (
    SELECT *, lists IS DISTINCT FROM lag(lists) OVER (PARTITION BY asset_key ORDER BY window_no) AS changes FROM windows
)
SELECT asset_key, arg_min(time_key, window_no) AS first_key, arg_max(time_key, window_no) AS last_key,
    lists[1] AS materialized_keys, lists[2] AS failed_keys, lists[3] AS materializing_keys
FROM (SELECT *, count(*) FILTER (changes) OVER (PARTITION BY asset_key ORDER BY window_no) AS run_no FROM marked)
WHERE len(flatten(lists)) > 0
GROUP BY asset_key, lists, run_no
