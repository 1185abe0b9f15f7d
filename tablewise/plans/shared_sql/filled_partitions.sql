-- The partitions of partitioned assets, each with the id of its first write, if any.
-- uses: asset_partitions, live_writes
SELECT p.*, w.filled_by
FROM asset_partitions p
LEFT JOIN (SELECT asset_key, partition_key, min(id) AS filled_by FROM live_writes GROUP BY ALL) w
    USING (asset_key, partition_key)
WHERE p.shape <> 'unpartitioned'
