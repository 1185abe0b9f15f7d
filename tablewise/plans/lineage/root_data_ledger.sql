-- The earliest time of each origin behind every materialization, found by walking up from it over the whole log.
-- uses: traced_inputs, record_yields, paths
WITH RECURSIVE behind AS (
    SELECT id AS event_id, asset_key, id FROM asset_records WHERE NOT is_source
    UNION
    SELECT b.event_id, b.asset_key, i.input_event_id FROM behind b JOIN traced_inputs i ON i.event_id = b.id
),
built AS (SELECT asset_key FROM asset_nodes WHERE NOT is_source),
roots AS (SELECT asset_key FROM built EXCEPT SELECT descendant FROM paths JOIN built ON asset_key = ancestor),
origins AS (
    SELECT asset_key, asset_key AS root_asset FROM roots
    UNION
    SELECT descendant, ancestor FROM paths JOIN roots ON asset_key = ancestor
)
SELECT b.event_id, coalesce(o.root_asset, r.asset_key) AS root_asset, b.asset_key,
    CASE WHEN count(*) = count(y.moment) THEN min(y.moment) END AS data_time
FROM behind b
JOIN record_yields y USING (id)
JOIN asset_records r USING (id)
LEFT JOIN origins o ON o.asset_key = CASE WHEN r.shape = 'time' THEN r.asset_key END
GROUP BY ALL
