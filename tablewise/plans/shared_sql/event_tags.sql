-- The tag values that hold for each event.
SELECT event_id, asset_key, tag_key, tag_value
FROM asset_event_tags
QUALIFY id = max(id) OVER (PARTITION BY event_id, tag_key) AND tag_value IS NOT NULL
