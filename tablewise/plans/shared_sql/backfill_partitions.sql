-- The distinct partitions in the ranges of each backfill.
-- uses: asset_partitions
WITH ranges AS (
    SELECT backfill_id, asset_key,
        min(ordinal) FILTER (partition_key = first_key) AS first_ordinal,
        min(ordinal) FILTER (partition_key = last_key) AS last_ordinal
    FROM backfill_targets JOIN asset_partitions USING (asset_key)
    GROUP BY backfill_id, asset_key, first_key, last_key
)
SELECT DISTINCT backfill_id, asset_key, partition_key, ordinal
FROM ranges JOIN asset_partitions USING (asset_key)
WHERE ordinal BETWEEN first_ordinal AND last_ordinal
