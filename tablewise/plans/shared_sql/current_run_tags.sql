-- The tag values that hold for each run.
SELECT run_id, tag_key, tag_value
FROM run_tags
QUALIFY id = max(id) OVER (PARTITION BY run_id, tag_key) AND tag_value IS NOT NULL
