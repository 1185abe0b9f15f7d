-- The hash of each event's code version and input versions.
-- uses: event_tags
WITH inputs AS (
    SELECT event_id, tag_value,
        '[''' || replace(substr(tag_key, length('sys/input_data_version/') + 1), '/', ''', ''') || ''']' AS as_list
    FROM event_tags
    WHERE starts_with(tag_key, 'sys/input_data_version/')
)
SELECT event_id, c.asset_key, CAST(count(i.tag_value) AS INT) AS n_inputs, CASE
    WHEN bool_or(i.tag_value = 'UNKNOWN') THEN 'UNKNOWN'
    ELSE sha256(c.tag_value || coalesce(string_agg(i.tag_value, '' ORDER BY i.as_list), ''))
END AS logical_version
FROM event_tags c LEFT JOIN inputs i USING (event_id)
WHERE c.tag_key = 'sys/code_version'
GROUP BY event_id, c.asset_key, c.tag_value
