-- Every partition that each backfill reaches, one read at a time, merged into runs of consecutive ones.
-- uses: backfill_partitions, partition_reads
WITH RECURSIVE reached AS (
    SELECT backfill_id, asset_key, partition_key FROM backfill_partitions
    UNION
    SELECT backfill_id, child, child_key
    FROM reached JOIN partition_reads ON parent = asset_key AND parent_key IS NOT DISTINCT FROM partition_key
),
placed AS (
    SELECT r.*, ordinal, ordinal - row_number() OVER (PARTITION BY backfill_id, r.asset_key ORDER BY ordinal) AS run
    FROM reached r
    JOIN asset_partitions p ON p.asset_key = r.asset_key AND p.partition_key IS NOT DISTINCT FROM r.partition_key
)
SELECT backfill_id, asset_key, arg_min(placed.partition_key, ordinal) AS first_key,
    arg_max(placed.partition_key, ordinal) AS last_key, count(*) AS n_partitions, count(t.partition_key) AS n_targeted
FROM placed LEFT JOIN backfill_partitions t USING (backfill_id, asset_key, ordinal)
GROUP BY backfill_id, asset_key, run
