-- Runs of filled partitions, told apart by the number of unfilled ones before them.
-- uses: filled_partitions
SELECT asset_key, arg_min(partition_key, ordinal) AS first_key, arg_max(partition_key, ordinal) AS last_key,
    count(*) AS n_partitions
FROM (
    SELECT *, count(*) FILTER (filled_by IS NULL) OVER (PARTITION BY asset_key ORDER BY ordinal) AS gaps_before
    FROM filled_partitions
)
WHERE filled_by IS NOT NULL
GROUP BY asset_key, gaps_before
