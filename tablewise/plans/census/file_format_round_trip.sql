-- Every row, unchanged, once per kind of source.
SELECT unnest(['csv', 'tsv', 'json', 'parquet', 'orc', 'table']) AS source_kind,
    escola_id, ano, nome, fundamental_qtd, modalidade_fund, atualizado_em
FROM schools
