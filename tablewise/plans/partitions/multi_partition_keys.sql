-- The expected and logged keys of two-dimensional assets.
-- uses: asset_partitions
SELECT asset_key, partition_key,
    CASE WHEN len(string_split(partition_key, '|')) = 2 THEN split_part(partition_key, '|', 1) END AS time_key,
    CASE WHEN len(string_split(partition_key, '|')) = 2 THEN split_part(partition_key, '|', 2) END AS static_key,
    bool_or(id IS NULL) AS is_valid, count(id) AS n_events
FROM (
    SELECT asset_key, partition_key, shape, id FROM event_logs JOIN shaped_assets USING (asset_key)
    UNION ALL
    SELECT asset_key, partition_key, shape, NULL FROM asset_partitions
)
WHERE shape = 'two_dimensional' AND partition_key IS NOT NULL
GROUP BY asset_key, partition_key
