-- The box plots of enrolment by zone and level.
WITH levels AS (
    SELECT bairro_zona, 'fundamental' AS tipo, fundamental_qtd AS qtd FROM schools
    UNION ALL
    SELECT bairro_zona, 'infantil', infantil_qtd FROM schools
),
boxed AS (
    SELECT *,
        quantile_cont(qtd, 0.25) OVER box AS q1,
        quantile_cont(qtd, 0.5) OVER box AS median,
        quantile_cont(qtd, 0.75) OVER box AS q3
    FROM (FROM levels UNION ALL SELECT bairro_zona, 'both', qtd FROM levels)
    WHERE bairro_zona IS NOT NULL AND isfinite(qtd)
    WINDOW box AS (PARTITION BY bairro_zona, tipo)
)
SELECT bairro_zona, tipo, count(*) AS n, q1, median, q3,
    least(min(qtd) FILTER (qtd >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
    greatest(max(qtd) FILTER (qtd <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
    count(*) FILTER (qtd NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM boxed
GROUP BY bairro_zona, tipo, q1, median, q3
