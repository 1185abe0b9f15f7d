-- The pairs of edges between static-only assets.
-- uses: shaped_edges
SELECT DISTINCT child, parent, pair.child_key, pair.parent_key,
    list_contains(child_static_keys, pair.child_key) AND list_contains(parent_static_keys, pair.parent_key) AS is_valid
FROM (
    SELECT *, unnest(coalesce(
        key_pairs,
        [{'parent_key': name, 'child_key': name} FOR name IN list_intersect(child_static_keys, parent_static_keys)]
    )) AS pair
    FROM shaped_edges
    WHERE mapping_kind IS NULL AND child_shape = 'static' AND parent_shape = 'static'
)
WHERE pair.child_key IS NOT NULL AND pair.parent_key IS NOT NULL
