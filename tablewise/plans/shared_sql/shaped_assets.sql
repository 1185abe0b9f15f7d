-- Each asset with the shape of its partitions.
SELECT *, CASE
    WHEN grain IS NULL AND static_keys IS NULL THEN 'unpartitioned'
    WHEN grain IS NULL THEN 'static'
    WHEN static_keys IS NULL THEN 'time'
    ELSE 'two_dimensional'
END AS shape
FROM asset_nodes
