-- Each school's pupils and their square.
SELECT escola_id, ano,
    CASE WHEN isfinite(fundamental_qtd) AND isfinite(infantil_qtd) THEN fundamental_qtd + infantil_qtd END AS pupils,
    pupils * pupils AS pupils_sq
FROM schools
