-- Two selections by lineage and their combinations.
-- uses: paths
WITH buildable AS (FROM asset_nodes WHERE NOT is_source),
prefixed AS (SELECT asset_key FROM buildable WHERE split_part(asset_key, '/', 1) IN ('core', 'finance')),
reports AS (SELECT asset_key FROM buildable WHERE group_name = 'reports'),
downstream AS (FROM prefixed UNION SELECT descendant FROM paths WHERE ancestor IN (FROM prefixed)),
upstream AS (
    SELECT asset_key FROM buildable JOIN paths ON ancestor = asset_key WHERE steps <= 2 AND descendant IN (FROM reports)
    EXCEPT FROM reports
),
neighbors AS (SELECT asset_key FROM buildable WHERE op_name IN (SELECT op_name FROM buildable NATURAL JOIN upstream))
SELECT 'downstream' AS selection, asset_key FROM downstream
UNION ALL SELECT 'upstream', * FROM upstream
UNION ALL SELECT 'union', * FROM (FROM downstream UNION FROM upstream)
UNION ALL SELECT 'intersection', * FROM (FROM downstream INTERSECT FROM upstream)
UNION ALL SELECT 'difference', * FROM (FROM downstream EXCEPT FROM upstream)
UNION ALL SELECT 'with_neighbors', * FROM (FROM upstream UNION FROM neighbors)
