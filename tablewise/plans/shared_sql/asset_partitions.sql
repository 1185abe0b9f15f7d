-- Every existing partition, including the single one of each unpartitioned asset.
-- uses: shaped_assets, asset_windows
SELECT
    n.asset_key, n.shape, w.window_no, w.time_key, s.static_key, w.window_start, w.window_end,
    CASE n.shape WHEN 'two_dimensional' THEN w.time_key || '|' || s.static_key
        ELSE coalesce(w.time_key, s.static_key) END
        AS partition_key,
    CAST(row_number() OVER (
        PARTITION BY n.asset_key ORDER BY w.window_no, list_position(n.static_keys, s.static_key)
    ) - 1 AS INT) AS ordinal
FROM shaped_assets n
LEFT JOIN asset_windows w USING (asset_key)
LEFT JOIN (SELECT DISTINCT asset_key, unnest(static_keys) AS static_key FROM asset_nodes) s USING (asset_key)
WHERE (n.grain IS NULL OR w.time_key IS NOT NULL) AND (n.static_keys IS NULL OR s.static_key IS NOT NULL)
