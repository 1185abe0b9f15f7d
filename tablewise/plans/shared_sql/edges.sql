-- The lineage edges between declared assets.
SELECT d.*, p.is_source AS parent_is_source, NOT p.is_source OR p.is_observable AS parent_has_records
FROM asset_deps d
JOIN asset_nodes c ON c.asset_key = d.child
JOIN asset_nodes p ON p.asset_key = d.parent
