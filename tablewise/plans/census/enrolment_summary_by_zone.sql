-- Enrolment by year, zone and level.
SELECT ano, bairro_zona, tipo, count(*) AS "count", avg(qtd) AS mean, stddev_samp(qtd) AS std, min(qtd) AS "min",
    quantile_cont(qtd, 0.25) AS q1, quantile_cont(qtd, 0.5) AS median, quantile_cont(qtd, 0.75) AS q3, max(qtd) AS "max"
FROM (
    SELECT *, unnest(['fundamental', 'infantil']) AS tipo, unnest([fundamental_qtd, infantil_qtd]) AS qtd FROM schools
)
WHERE isfinite(qtd)
GROUP BY ALL
