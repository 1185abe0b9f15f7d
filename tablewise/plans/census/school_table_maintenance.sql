-- The table after its load, insert, update and delete.
SELECT escola_id, ano,
    CASE WHEN ano IS DISTINCT FROM 2023 THEN nome END AS nome,
    CASE WHEN ano = 2022 AND bairro_zona = 'RURAL' THEN 'CAMPO' ELSE bairro_zona END AS bairro_zona,
    professores_qtd
FROM schools
WHERE (professores_qtd < 5) IS NOT TRUE
