-- The fewest reads from a recently written partition to each partition, by a search that visits each one once.
-- uses: partition_reads, live_writes
WITH RECURSIVE walk (asset_key, partition_key, distance) USING KEY (asset_key, partition_key) AS (
    SELECT p.asset_key, p.partition_key, 0
    FROM asset_partitions p
    SEMI JOIN (FROM live_writes WHERE ts >= TIMESTAMP '2024-04-13') w
        ON w.asset_key = p.asset_key AND (p.shape = 'unpartitioned' OR w.partition_key = p.partition_key)
    UNION ALL
    SELECT DISTINCT child, child_key, w.distance + 1
    FROM walk w JOIN partition_reads ON parent = w.asset_key AND parent_key IS NOT DISTINCT FROM w.partition_key
    ANTI JOIN recurring.walk known ON known.asset_key = child AND known.partition_key IS NOT DISTINCT FROM child_key
)
SELECT * FROM walk
