-- The overlaps of unshifted edges between time-only assets of one zone.
-- uses: shaped_edges, asset_windows
SELECT child, parent, c.time_key AS child_key, p.time_key AS parent_key,
    coalesce(min(p.window_start) OVER reader <= c.window_start AND max(p.window_end) OVER reader >= c.window_end, false)
        AS covered
FROM shaped_edges
JOIN asset_windows c ON c.asset_key = child
LEFT JOIN asset_windows p ON p.asset_key = parent AND p.window_start < c.window_end AND c.window_start < p.window_end
WHERE mapping_kind IS NULL AND child_shape = 'time' AND parent_shape = 'time' AND start_shift = 0 AND end_shift = 0
    AND child_zone = parent_zone
WINDOW reader AS (PARTITION BY child, parent, c.window_no)
