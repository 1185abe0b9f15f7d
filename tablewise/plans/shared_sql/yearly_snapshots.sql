-- One row per school and year.
SELECT *
FROM (
    SELECT escola_id, ano, bairro_zona, nullif(professores_qtd, 'NaN') AS professores_qtd, atualizado_em
    FROM schools
    WHERE escola_id IS NOT NULL AND ano IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY escola_id, ano
    ORDER BY atualizado_em DESC NULLS LAST, professores_qtd DESC NULLS LAST, bairro_zona DESC NULLS LAST
) = 1
