-- Why each stale asset is stale.
-- uses: asset_versions, paths
WITH RECURSIVE judged AS (
    SELECT * FROM asset_versions
    WHERE NOT is_source AND event_id IS NOT NULL AND shape = 'unpartitioned' AND asset_key NOT IN (
        SELECT descendant FROM paths JOIN shaped_assets ON asset_key = ancestor WHERE shape <> 'unpartitioned'
    )
),
inputs AS (
    SELECT j.asset_key, substr(t.tag_key, length('sys/input_data_version/') + 1) AS dependency, t.tag_value
    FROM judged j JOIN event_tags t USING (event_id)
    WHERE j.built_with IS NOT NULL AND starts_with(t.tag_key, 'sys/input_data_version/')
),
per_parent AS (
    SELECT j.asset_key, e.parent, CASE
        WHEN j.built_with IS NOT NULL AND i.tag_value IS NULL THEN 'added'
        WHEN i.tag_value <> p.data_version THEN 'new_version'
        WHEN j.built_with IS NULL AND NOT p.is_source AND p.event_id IS NULL THEN 'new_input'
        WHEN j.built_with IS NULL AND NOT p.is_source AND p.ts > j.ts THEN 'newer_record'
    END AS reason
    FROM judged j
    JOIN edges e ON e.child = j.asset_key
    JOIN asset_versions p ON p.asset_key = e.parent
    LEFT JOIN inputs i ON i.asset_key = j.asset_key AND i.dependency = e.parent
),
own AS (
    SELECT asset_key, CAST(NULL AS VARCHAR) AS dependency, 'code_changed' AS reason
    FROM judged
    WHERE code_version <> '' AND code_version <> built_with
    UNION ALL
    SELECT asset_key, dependency, 'removed' FROM inputs ANTI JOIN edges ON child = asset_key AND parent = dependency
),
stale AS (
    SELECT asset_key FROM (SELECT asset_key FROM own UNION ALL SELECT asset_key FROM per_parent
        WHERE reason IS NOT NULL)
    UNION
    SELECT p.asset_key FROM per_parent p JOIN stale s ON s.asset_key = p.parent
),
reasons AS (
    SELECT * FROM own
    UNION ALL
    SELECT asset_key, parent, CASE WHEN parent IN (FROM stale) THEN 'stale_parent' ELSE reason END FROM per_parent
)
SELECT asset_key, dependency,
    CASE WHEN reason = 'code_changed' THEN 'CODE' WHEN reason IN ('added', 'removed') THEN 'DEPENDENCIES'
        ELSE 'DATA' END
        AS category,
    reason
FROM reasons
WHERE reason IS NOT NULL
