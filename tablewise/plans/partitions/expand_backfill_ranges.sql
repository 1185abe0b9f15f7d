-- The partitions that each backfill targets.
-- uses: backfill_partitions
SELECT * FROM backfill_partitions
