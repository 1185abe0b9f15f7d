-- The partitions that were never written.
-- uses: filled_partitions
SELECT asset_key, partition_key, ordinal FROM filled_partitions WHERE filled_by IS NULL
