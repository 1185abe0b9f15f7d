-- The causes at the ends of the chains of stale parents.
-- uses: staleness_causes
WITH RECURSIVE walk AS (
    SELECT DISTINCT asset_key, asset_key AS reached, 0 AS steps FROM staleness_causes
    UNION
    SELECT w.asset_key, c.dependency, w.steps + 1
    FROM walk w JOIN staleness_causes c ON c.asset_key = w.reached AND c.reason = 'stale_parent'
)
SELECT w.asset_key, CASE WHEN at_parent THEN c.dependency ELSE c.asset_key END AS root_asset, c.category, c.reason,
    CASE WHEN NOT at_parent THEN c.dependency END AS dependency, min(w.steps + CAST(at_parent AS INT)) AS depth
FROM walk w
JOIN (SELECT *, reason IN ('new_version', 'newer_record') AS at_parent FROM staleness_causes) c
    ON c.asset_key = w.reached AND c.reason <> 'stale_parent'
GROUP BY 1, 2, 3, 4, 5
