-- One version for each year in which a school appears first or has changed.
-- uses: yearly_snapshots
SELECT escola_id, ano AS valid_from, lead(ano) OVER (PARTITION BY escola_id ORDER BY ano) AS valid_to,
    bairro_zona, professores_qtd
FROM (
    SELECT * FROM yearly_snapshots
    WINDOW years AS (PARTITION BY escola_id ORDER BY ano)
    QUALIFY row_number() OVER years = 1
        OR bairro_zona IS DISTINCT FROM lag(bairro_zona) OVER years
        OR professores_qtd IS DISTINCT FROM lag(professores_qtd) OVER years
)
