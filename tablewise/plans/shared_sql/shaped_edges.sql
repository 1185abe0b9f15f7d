-- Each edge between declared assets with the shapes and zones of its ends.
-- uses: shaped_assets
SELECT
    d.* REPLACE (coalesce(start_shift, 0) AS start_shift, coalesce(end_shift, 0) AS end_shift),
    c.shape AS child_shape, coalesce(c.tz_name, 'UTC') AS child_zone, c.static_keys AS child_static_keys,
    p.shape AS parent_shape, coalesce(p.tz_name, 'UTC') AS parent_zone, p.static_keys AS parent_static_keys
FROM asset_deps d
JOIN shaped_assets c ON c.asset_key = d.child
JOIN shaped_assets p ON p.asset_key = d.parent
