-- Each asset's latest record, its data version, and the code version that it was built with.
-- uses: live_events, shaped_assets, event_tags
WITH latest AS (
    SELECT n.asset_key, n.is_source, n.shape, n.code_version, max(e.id) AS event_id, arg_max(e.ts, e.id) AS ts
    FROM shaped_assets n
    LEFT JOIN live_events e ON e.asset_key = n.asset_key
        AND e.event_type = CASE WHEN n.is_source THEN 'ASSET_OBSERVATION' ELSE 'ASSET_MATERIALIZATION' END
    GROUP BY ALL
)
SELECT l.*, c.tag_value AS built_with,
    CASE WHEN NOT l.is_source AND l.event_id IS NULL THEN 'NULL'
        ELSE coalesce(v.tag_value, 'INITIAL') END AS data_version
FROM latest l
LEFT JOIN event_tags v ON v.event_id = l.event_id AND v.tag_key = 'sys/data_version'
LEFT JOIN event_tags c ON c.event_id = l.event_id AND c.tag_key = 'sys/code_version'
