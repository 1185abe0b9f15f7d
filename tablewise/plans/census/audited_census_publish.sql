-- The offending rows of each check in both outputs. They are held back only if some check fails over 1% of all rows.
WITH flagged AS (
    SELECT escola_id IS NULL AS no_id,
        (bairro_zona NOT IN ('NORTE', 'SUL', 'LESTE', 'OESTE', 'CENTRO', 'RURAL')) IS TRUE AS odd_zone,
        (professores_qtd NOT BETWEEN 0 AND 500 AND NOT isnan(professores_qtd)) IS TRUE AS odd_staff
    FROM schools
),
verdict AS (
    SELECT greatest(count_if(no_id), count_if(odd_zone), count_if(odd_staff)) > count(*) * 0.01::DOUBLE AS refused
    FROM flagged
),
routed AS (
    SELECT *, IF((FROM verdict) AND (no_id OR odd_zone OR odd_staff), 'quarantine', 'schools') AS output_name
    FROM flagged
),
counts AS (
    SELECT output_name, count(no_id) AS row_count,
        [count(*) FILTER (no_id), count(*) FILTER (odd_zone), count(*) FILTER (odd_staff)] AS failures
    FROM (VALUES ('schools'), ('quarantine')) AS outputs (output_name) LEFT JOIN routed USING (output_name)
    GROUP BY output_name
)
SELECT output_name, row_count, unnest(['not_null', 'in_set', 'in_range']) AS check_name,
    unnest(['escola_id', 'bairro_zona', 'professores_qtd']) AS column_name, unnest(failures) AS n_failed
FROM counts
