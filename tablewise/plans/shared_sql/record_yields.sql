-- The records that yield a time of their own.
-- uses: traced_inputs, unbroken_windows
WITH observations AS (
    SELECT r.*, t.tag_value AS data_version
    FROM asset_records r LEFT JOIN event_tags t ON t.event_id = r.id AND t.tag_key = 'sys/data_version'
    WHERE r.is_source AND r.shape <> 'time'
)
SELECT id, (SELECT max(window_end) FROM unbroken_windows w WHERE w.asset_key = r.asset_key AND w.reached_by <= r.id)
    AS moment
FROM asset_records r
WHERE shape = 'time'
UNION ALL
SELECT id, CASE WHEN data_version IS NOT NULL THEN coalesce((
    SELECT arg_min(later.ts, later.id) FROM observations later
    WHERE later.asset_key = o.asset_key AND later.id > o.id AND later.data_version <> o.data_version
), TIMESTAMP '2024-04-15') END
FROM observations o
UNION ALL
SELECT id, ts
FROM asset_records
WHERE NOT is_source AND shape <> 'time' AND id NOT IN (SELECT event_id FROM traced_inputs)
    AND asset_key NOT IN (SELECT child FROM edges WHERE child <> parent AND NOT parent_is_source)
