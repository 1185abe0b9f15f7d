-- Every offending value.
WITH numbers AS (
    SELECT escola_id, ano, unnest([
        {check_name: 'ge', column_name: 'fundamental_qtd', number_value: fundamental_qtd, ok: fundamental_qtd >= 0},
        ('le', 'fundamental_qtd', fundamental_qtd, fundamental_qtd <= 2000),
        ('gt', 'professores_qtd', professores_qtd, professores_qtd > 0),
        ('lt', 'professores_qtd', professores_qtd, professores_qtd < 100),
        ('ne', 'auxiliares_qtd', auxiliares_qtd, auxiliares_qtd <> -1),
        ('eq', 'infantil_qtd', infantil_qtd, infantil_qtd = trunc(infantil_qtd))
    ], recursive := true)
    FROM schools
)
SELECT check_name, column_name, escola_id, ano, number_value, NULL AS text_value
FROM numbers
WHERE NOT ok AND NOT isnan(number_value)
UNION ALL
SELECT 'starts_with', 'nome', escola_id, ano, NULL, nome
FROM schools
WHERE NOT regexp_matches(nome, '^(Escola|Creche|Colégio|Núcleo)')
UNION ALL
SELECT 'custom', 'nome', escola_id, ano, NULL, nome FROM schools WHERE nome <> nfc_normalize(nome)
