-- Three rules on each town's yearly delivery.
WITH usable AS (
    SELECT municipio, ano,
        CASE WHEN isfinite(fundamental_qtd) THEN fundamental_qtd ELSE 0 END AS primary_pupils,
        CASE WHEN isfinite(infantil_qtd) THEN infantil_qtd ELSE 0 END AS preschool_pupils,
        CASE WHEN isfinite(professores_qtd) THEN professores_qtd END AS teachers,
        count(teachers) OVER (PARTITION BY municipio, ano, teachers) AS frequency
    FROM schools
),
deliveries AS (
    SELECT municipio, ano,
        round(sum(primary_pupils) - sum(preschool_pupils), 6) AS sum_order,
        round(avg(teachers), 6) AS mean_range,
        round(max(frequency) / nullif(count(teachers), 0), 6) AS custom
    FROM usable
    GROUP BY ALL
)
SELECT municipio, ano, check_name, observed, coalesce(CASE check_name
    WHEN 'sum_order' THEN observed > 0
    WHEN 'mean_range' THEN observed BETWEEN 18 AND 23
    ELSE observed <= 0.1
END, false) AS passed
FROM deliveries UNPIVOT INCLUDE NULLS (observed FOR check_name IN (sum_order, mean_range, custom))
