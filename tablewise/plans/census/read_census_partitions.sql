-- The rows of the chosen partitions.
SELECT ano || '|' || bairro_zona AS partition_key, escola_id, nome, professores_qtd
FROM schools
WHERE partition_key IN ('2022|NORTE', '2023|NORTE', '2023|SUL', '2021|RURAL', '2030|SUL')
