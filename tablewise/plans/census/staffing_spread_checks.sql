-- The Gini coefficient of each delivery's teachers per school, from their ranks, and its negative counts.
WITH ranked AS (
    SELECT municipio, ano,
        CASE WHEN isfinite(professores_qtd) THEN professores_qtd END AS reported,
        CASE WHEN reported >= 0 THEN reported END AS teachers,
        row_number() OVER (PARTITION BY municipio, ano ORDER BY teachers NULLS LAST) AS place
    FROM schools
)
SELECT municipio, ano, 'gini' AS check_name,
    CASE WHEN sum(teachers) = 0 THEN 0
        ELSE round((2 * sum(place * teachers) / sum(teachers) - count(teachers) - 1) / count(teachers), 9)
    END AS observed,
    coalesce(observed <= 0.3, false) AS passed
FROM ranked
GROUP BY municipio, ano
UNION ALL
SELECT municipio, ano, 'negative_counts', count(*) FILTER (reported < 0) AS observed, observed = 0
FROM ranked
GROUP BY municipio, ano
