-- Whether a path joins each asset to another of its group.
-- uses: paths
WITH members AS (SELECT asset_key, group_name FROM asset_nodes WHERE NOT is_source AND group_name IS NOT NULL),
within_group AS (
    SELECT ancestor, descendant
    FROM paths JOIN members a ON a.asset_key = ancestor JOIN members d ON d.asset_key = descendant
    WHERE a.group_name = d.group_name
)
SELECT *, asset_key NOT IN (SELECT descendant FROM within_group) AS is_root,
    asset_key NOT IN (SELECT ancestor FROM within_group) AS is_sink
FROM members
