-- Each partitioned asset's partitions by status.
-- uses: partition_statuses
SELECT asset_key, count(ordinal) AS n_partitions,
    count(*) FILTER (status = 'MATERIALIZED') AS n_materialized,
    count(*) FILTER (status = 'FAILED') AS n_failed,
    count(*) FILTER (status = 'MATERIALIZING') AS n_materializing,
    count(ordinal) - count(status) AS n_missing
FROM shaped_assets n LEFT JOIN partition_statuses USING (asset_key)
WHERE n.shape <> 'unpartitioned'
GROUP BY asset_key
