-- Every child partition with every parent partition that it reads, found by testing all pairs of each edge.
-- uses: shaped_edges, asset_partitions
WITH readers AS MATERIALIZED (
    SELECT e.*, c.partition_key AS child_key, c.static_key AS child_static_key, s.tick AS span_start, f.tick AS span_end
    FROM shaped_edges e
    JOIN asset_partitions c ON c.asset_key = e.child
    LEFT JOIN asset_ticks s ON s.asset_key = e.child AND s.tick_no = c.window_no + e.start_shift
    LEFT JOIN asset_ticks f ON f.asset_key = e.child AND f.tick_no = c.window_no + 1 + e.end_shift
)
SELECT child, parent, child_key, p.partition_key AS parent_key
FROM readers JOIN asset_partitions p ON p.asset_key = parent
WHERE CASE
    WHEN mapping_kind = 'all' THEN true
    WHEN mapping_kind = 'last' THEN p.ordinal = (SELECT max(ordinal) FROM asset_partitions
        WHERE asset_key = p.asset_key)
    WHEN mapping_kind = 'specific' THEN list_contains(parent_keys, p.partition_key)
    WHEN mapping_kind = 'identity' THEN child_key = p.partition_key
    WHEN mapping_kind IS NULL THEN
        (span_start IS NULL OR p.time_key IS NULL
            OR greatest(span_start, p.window_start) < least(span_end, p.window_end))
        AND CASE
            WHEN child_static_key IS NULL OR p.static_key IS NULL THEN true
            WHEN key_pairs IS NULL THEN child_static_key = p.static_key
            ELSE list_contains(key_pairs, {'parent_key': p.static_key, 'child_key': child_static_key})
        END
END
