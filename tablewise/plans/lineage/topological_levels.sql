-- The longest path that ends in each asset.
-- uses: paths
SELECT asset_key, coalesce(max(steps), 0) AS build_level
FROM asset_nodes LEFT JOIN paths ON descendant = asset_key
GROUP BY asset_key
