-- The census contract, held against the stored columns.
WITH declared(column_name, family, required) AS (
    VALUES ('escola_id', '.*INT.*', true), ('ano', 'VARCHAR', true), ('nome', 'VARCHAR', true),
        ('bairro_zona', 'VARCHAR', true), ('professores_qtd', 'FLOAT|DOUBLE', true),
            ('modalidade_inf', 'BOOLEAN', true),
        ('atualizado_em', 'TIMESTAMP.*', true), ('turmas_qtd', '.*INT.*', true), ('telefone', 'VARCHAR', false)
),
compared AS (SELECT * FROM declared FULL JOIN (DESCRIBE schools) USING (column_name)),
offending AS (
    SELECT
        count(*) - count(escola_id) AS escola_id,
        count(*) - count(ano) AS ano,
        count(*) - count(nome) AS nome,
        count(*) - count(bairro_zona) AS bairro_zona,
        count(*) - count(*) FILTER (professores_qtd BETWEEN 0 AND 500) AS professores_qtd,
        count(*) - count(modalidade_inf) AS modalidade_inf,
        count(*) - count(atualizado_em) AS atualizado_em
    FROM schools
),
counted(check_name, column_name, n_failed) AS (
    SELECT 'values', * FROM offending UNPIVOT (n_failed FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'no_extra_columns', '*', count(*) FILTER (family IS NULL) FROM compared
    UNION ALL SELECT 'exact_columns', '*', count(*) FILTER (family IS NULL OR column_type IS NULL) FROM compared
)
SELECT check_name, column_name, n_failed = 0 AS passed, n_failed FROM counted
UNION ALL
SELECT 'exists', column_name, column_type IS NOT NULL OR NOT required, NULL FROM compared WHERE family IS NOT NULL
UNION ALL
SELECT 'dtype', column_name, regexp_full_match(column_type, family) AS fits, NULL FROM compared WHERE fits IS NOT NULL
UNION ALL
SELECT 'row_count', '*', abs(count(*) - 56000) <= 5000, NULL FROM schools
UNION ALL
SELECT 'exact_order', '*', list(column_name) = (SELECT list(column_name) FROM declared), NULL FROM (DESCRIBE schools)
