-- Each ancestor and descendant, once for every length of path between them.
-- uses: edges
WITH RECURSIVE walk AS (
    SELECT parent AS ancestor, child AS descendant, 1 AS steps FROM edges WHERE child <> parent
    UNION
    SELECT ancestor, child, steps + 1 FROM walk JOIN edges ON parent = descendant AND child <> parent
)
SELECT * FROM walk
