-- The expectations that each delivery fails, and its row count if there are none.
WITH deliveries AS (
    SELECT municipio, ano, count(*) AS n_rows, [
        ('max', round(max(teachers), 6) BETWEEN 10 AND 100),
        ('mean', round(avg(teachers), 6) BETWEEN 15 AND 30),
        ('median', round(median(teachers), 6) BETWEEN 15 AND 30),
        ('min', round(min(teachers), 6) BETWEEN 1 AND 30),
        ('name_length', count(*) FILTER (nome = '') = 0),
        ('not_null', 20 * (count(*) - count(teachers)) <= count(*)),
        ('quantiles', round(quantile_cont(teachers, 0.05), 6) >= 4 AND round(quantile_cont(teachers, 0.95), 6) <= 60),
        ('row_count', count(*) BETWEEN 5 AND 100000)
    ] AS outcomes
    FROM (SELECT *, CASE WHEN isfinite(professores_qtd) THEN professores_qtd END AS teachers FROM schools)
    GROUP BY municipio, ano
)
SELECT municipio, ano, n_rows,
    [outcome[1] FOR outcome IN outcomes IF outcome[2] IS NOT TRUE] AS failed,
    len(failed) = 0 AS success,
    CASE WHEN success THEN n_rows END AS released_rows
FROM deliveries
