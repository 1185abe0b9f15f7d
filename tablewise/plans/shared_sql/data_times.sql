-- The earliest time behind the latest record of each asset, found by walking up from that record.
-- uses: traced_inputs, record_yields
WITH RECURSIVE behind AS (
    SELECT asset_key, max(id) AS id FROM asset_records GROUP BY asset_key
    UNION
    SELECT b.asset_key, i.input_event_id FROM behind b JOIN traced_inputs i ON i.event_id = b.id
)
SELECT n.asset_key, CASE WHEN count(y.id) = count(y.moment) THEN min(y.moment) END AS data_time
FROM asset_nodes n LEFT JOIN behind b USING (asset_key) LEFT JOIN record_yields y ON y.id = b.id
GROUP BY n.asset_key
