-- The readable writes and observations of a period.
-- uses: live_events, event_bodies, event_tags
SELECT id, event_type, ts, asset_key, partition_key,
    CASE WHEN json_type(document, '$.metadata.row_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(document ->> '$.metadata.row_count' AS BIGINT) END AS row_count,
    CASE WHEN json_type(document, '$.metadata.branch') = 'VARCHAR' THEN document ->> '$.metadata.branch' END AS branch,
    coalesce((SELECT list(tag_key || '=' || tag_value ORDER BY tag_key) FROM event_tags WHERE event_id = id), [])
        AS tags
FROM live_events JOIN event_bodies USING (id)
WHERE event_type IN ('ASSET_MATERIALIZATION', 'ASSET_OBSERVATION')
    AND ts > TIMESTAMP '2024-03-08' AND ts < TIMESTAMP '2024-04-08'
