-- The windows that exist on 2024-04-15.
-- uses: asset_ticks
SELECT a.asset_key, a.tick_no AS window_no, a.time_key, a.tick AS window_start, b.tick AS window_end
FROM asset_ticks a
JOIN asset_ticks b ON b.asset_key = a.asset_key AND b.tick_no = a.tick_no + 1
JOIN asset_nodes n ON n.asset_key = a.asset_key
WHERE a.tick_no >= 0
QUALIFY a.tick_no < coalesce(n.end_offset, 0)
    + count(*) FILTER (b.tick <= TIMESTAMP '2024-04-15') OVER (PARTITION BY a.asset_key)
