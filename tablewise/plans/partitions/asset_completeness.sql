-- The unfilled partitions of each partitioned asset.
-- uses: filled_partitions
SELECT asset_key, count(ordinal) - count(filled_by) AS n_missing, n_missing = 0 AS is_complete
FROM shaped_assets n LEFT JOIN filled_partitions USING (asset_key)
WHERE n.shape <> 'unpartitioned'
GROUP BY asset_key
