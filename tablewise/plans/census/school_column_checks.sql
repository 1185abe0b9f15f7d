-- The offending rows of each column check.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ano, escola_id) AS occurrence,
        bairro_zona IN ('NORTE', 'SUL', 'LESTE', 'OESTE', 'CENTRO', 'RURAL') AS known_zone
    FROM schools
),
counts AS (
    SELECT
        count(*) FILTER (professores_qtd IS NULL OR isnan(professores_qtd)) AS not_null,
        count(*) FILTER (occurrence > 1) AS "unique",
        count(*) FILTER (known_zone IS NOT TRUE) AS in_set,
        count(*) FILTER ((fundamental_qtd BETWEEN 0 AND 2000) IS NOT TRUE) AS in_range,
        count(*) FILTER (occurrence > 1 AND escola_id IS NOT NULL) AS unique_ignore_missing,
        count(*) FILTER (NOT known_zone) AS in_set_ignore_missing,
        count(*) FILTER (fundamental_qtd NOT BETWEEN 0 AND 2000 AND NOT isnan(fundamental_qtd))
            AS in_range_ignore_missing,
        count(*) FILTER (infantil_qtd < 0) AS "min",
        count(*) FILTER (infantil_qtd > 1000 AND NOT isnan(infantil_qtd)) AS "max",
        count(*) FILTER ((atualizado_em BETWEEN '2021-01-01' AND '2024-01-01') IS NOT TRUE) AS in_range_time
    FROM numbered
)
SELECT check_name, n_failed, n_failed = 0 AS passed FROM counts UNPIVOT (n_failed FOR check_name IN (COLUMNS(*)))
