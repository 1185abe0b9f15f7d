-- Every partition of town and year with its rows, gathered under each downstream key that reads it.
WITH towns AS (
    SELECT DISTINCT municipio AS town FROM schools WHERE municipio <> '' AND NOT regexp_matches(municipio, '[|,\[\]]')
),
upstream AS (
    SELECT town, year, (SELECT count(*) FROM schools WHERE municipio = town AND ano = year) AS size
    FROM towns, range(2020, 2024) AS years(year)
),
reads AS (
    SELECT 'periods' AS asset_name, 'early|' || town AS partition_key, size FROM upstream WHERE year <= 2022
    UNION ALL
    SELECT 'periods', 'late|' || town, size FROM upstream WHERE year >= 2022
    UNION ALL
    SELECT 'current', town || '|' || unnest(['draft', 'final']), size FROM upstream WHERE year = 2023
    UNION ALL
    SELECT 'national', unnest(['public', 'internal']) || '|' || year, size
    FROM range(2020, 2024) AS years(year) LEFT JOIN upstream USING (year)
    UNION ALL
    SELECT 'towns', town, size FROM upstream
)
SELECT asset_name, partition_key, count(size) AS n_upstream, count(*) FILTER (size = 0) AS n_empty,
    CAST(coalesce(sum(size), 0) AS BIGINT) AS n_rows
FROM reads
GROUP BY asset_name, partition_key
