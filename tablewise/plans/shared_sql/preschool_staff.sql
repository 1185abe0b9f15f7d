-- Each preschool's whole numbers of teachers (x) and assistants (y).
SELECT
    municipio,
    CAST(CASE WHEN isfinite(professores_qtd) THEN trunc(professores_qtd) ELSE 0 END AS BIGINT) AS x,
    CAST(CASE WHEN isfinite(auxiliares_qtd) THEN trunc(auxiliares_qtd) ELSE 0 END AS BIGINT) AS y
FROM schools
WHERE modalidade_inf
