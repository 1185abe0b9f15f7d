-- The least-squares plane by Cramer's rule, which holds for features that are not collinear.
WITH training AS (
    SELECT escola_id, ano, fundamental_qtd AS a, infantil_qtd AS b, professores_qtd AS y
    FROM schools
    WHERE a > 0 AND a < 2000 AND b > 0 AND b < 2000 AND y > 0 AND y < 100
),
plane AS (
    SELECT avg(a) AS mean_a, avg(b) AS mean_b, avg(y) AS mean_y,
        var_pop(a) * var_pop(b) - covar_pop(a, b) ^ 2 AS determinant,
        (covar_pop(a, y) * var_pop(b) - covar_pop(b, y) * covar_pop(a, b)) / determinant AS per_a,
        (covar_pop(b, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, b)) / determinant AS per_b
    FROM training
)
SELECT escola_id, ano, a AS fundamental_qtd, b AS infantil_qtd, y AS professores_qtd,
    mean_y + per_a * (a - mean_a) + per_b * (b - mean_b) AS predicted,
    1 - sum((y - predicted) ^ 2) OVER () / sum((y - mean_y) ^ 2) OVER () AS r2
FROM training, plane
