-- The shortest path from each asset to each of its descendants.
-- uses: paths
SELECT ancestor, descendant, min(steps) AS distance FROM paths GROUP BY ALL
