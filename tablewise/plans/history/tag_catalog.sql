-- The owners of each stored tag value.
SELECT 'run' AS owner_kind, tag_key, tag_value, count(DISTINCT run_id) AS n_owners FROM run_tags GROUP BY ALL
UNION ALL
SELECT 'event', tag_key, tag_value, count(DISTINCT event_id) FROM asset_event_tags GROUP BY ALL
