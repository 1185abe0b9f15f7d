-- The partitions that are missing, older than what they read, or below such a partition.
-- uses: partition_reads, live_writes
WITH RECURSIVE records AS (
    SELECT asset_key, CASE WHEN shape <> 'unpartitioned' THEN partition_key END AS partition_key, max(id) AS record_id
    FROM live_writes JOIN shaped_assets USING (asset_key)
    GROUP BY 1, 2
),
buildable AS (
    SELECT p.asset_key, p.partition_key, r.record_id
    FROM asset_partitions p
    JOIN asset_nodes n ON n.asset_key = p.asset_key AND NOT n.is_source
    LEFT JOIN records r ON r.asset_key = p.asset_key AND r.partition_key IS NOT DISTINCT FROM p.partition_key
),
observed AS (
    SELECT asset_key, max(id) AS observation_id
    FROM live_events JOIN asset_nodes USING (asset_key)
    WHERE event_type = 'ASSET_OBSERVATION' AND is_source AND is_observable
    GROUP BY asset_key
),
judged AS (
    SELECT c.asset_key, c.partition_key, CASE
        WHEN c.record_id IS NULL THEN 'missing'
        WHEN max(p.record_id) > c.record_id THEN 'parent_newer'
        WHEN max(o.observation_id) > c.record_id THEN 'source_newer'
    END AS reason
    FROM buildable c
    LEFT JOIN partition_reads r ON r.child = c.asset_key AND r.child_key IS NOT DISTINCT FROM c.partition_key
    LEFT JOIN buildable p ON p.asset_key = r.parent AND p.partition_key IS NOT DISTINCT FROM r.parent_key
    LEFT JOIN observed o ON o.asset_key = r.parent
    GROUP BY c.asset_key, c.partition_key, c.record_id
),
unreconciled AS (
    SELECT * FROM judged WHERE reason IS NOT NULL
    UNION
    SELECT j.asset_key, j.partition_key, coalesce(j.reason, 'parent_unreconciled')
    FROM unreconciled u
    JOIN partition_reads r ON r.parent = u.asset_key AND r.parent_key IS NOT DISTINCT FROM u.partition_key
    JOIN judged j ON j.asset_key = r.child AND j.partition_key IS NOT DISTINCT FROM r.child_key
)
SELECT * FROM unreconciled
