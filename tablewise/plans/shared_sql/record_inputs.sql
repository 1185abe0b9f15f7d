-- The record of each parent that every materialization read.
-- uses: live_writes, edges, event_tags, asset_records
WITH wanted AS (
    SELECT w.id AS event_id, e.parent, w.asset_key, CASE
        WHEN t.tag_value IS NULL THEN w.id - 1
        WHEN regexp_full_match(t.tag_value, '[0-9]+')
            THEN coalesce(try_cast(t.tag_value AS BIGINT), 9223372036854775807)
    END AS up_to
    FROM live_writes w
    JOIN edges e ON e.child = w.asset_key AND e.child <> e.parent AND e.parent_has_records
    LEFT JOIN event_tags t ON t.event_id = w.id AND t.tag_key = 'sys/input_event_pointer/' || e.parent
)
SELECT w.event_id, w.parent, w.asset_key, r.id AS input_event_id, r.ts AS input_ts
FROM wanted w ASOF LEFT JOIN asset_records r ON r.asset_key = w.parent AND r.id <= w.up_to
