-- The unpartitioned non-sources whose only declared parents are unobservable sources.
-- uses: shaped_assets, edges
SELECT asset_key
FROM shaped_assets
WHERE NOT is_source AND shape = 'unpartitioned' AND asset_key NOT IN (SELECT child FROM edges WHERE parent_has_records)
