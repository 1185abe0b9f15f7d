-- Zone totals of all rows and, for the stale view, of the first load.
SELECT stage, bairro_zona, count(*) AS n_rows, count(*) FILTER (modalidade_inf) AS n_preschool
FROM (SELECT *, unnest(['view', 'stale', 'refreshed']) AS stage FROM schools)
WHERE stage <> 'stale' OR ano < 2023
GROUP BY ALL
