-- Each backfill's targets per asset, by what has become of them.
-- uses: backfill_partitions, partition_reads, current_run_tags
WITH RECURSIVE activity AS (
    SELECT t.tag_value AS backfill_id, e.asset_key, e.partition_key, e.event_type, r.status
    FROM current_run_tags t JOIN runs r USING (run_id) JOIN event_logs e USING (run_id)
    WHERE t.tag_key = 'sys/backfill'
),
targets AS (
    SELECT backfill_id, asset_key, partition_key,
        count(*) FILTER (event_type = 'ASSET_MATERIALIZATION_PLANNED') > 0 AS requested,
        count(*) FILTER (event_type = 'ASSET_MATERIALIZATION') > 0 AS written,
        count(*) FILTER (event_type = 'ASSET_MATERIALIZATION_PLANNED' AND status IN ('FAILURE', 'CANCELED')) > 0
            AS broke
    FROM backfill_partitions LEFT JOIN activity USING (backfill_id, asset_key, partition_key)
    GROUP BY 1, 2, 3
),
failures AS (
    SELECT backfill_id, asset_key, partition_key, true AS failed FROM targets WHERE broke AND NOT written
    UNION
    SELECT t.backfill_id, t.asset_key, t.partition_key, true
    FROM failures f
    JOIN partition_reads r ON r.parent = f.asset_key AND r.parent_key = f.partition_key
    JOIN targets t ON t.backfill_id = f.backfill_id AND t.asset_key = r.child AND t.partition_key = r.child_key
    WHERE NOT t.written
)
SELECT backfill_id, asset_key, count(*) AS n_targeted, count(*) FILTER (requested) AS n_requested,
    count(*) FILTER (written) AS n_materialized, count(failed) AS n_failed,
    count(*) FILTER (requested AND NOT written AND failed IS NULL) AS n_in_progress,
    bool_and(bool_and(written OR failed IS NOT NULL)) OVER (PARTITION BY backfill_id) AS is_complete
FROM targets LEFT JOIN failures USING (backfill_id, asset_key, partition_key)
GROUP BY backfill_id, asset_key
