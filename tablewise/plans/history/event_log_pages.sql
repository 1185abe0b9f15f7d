-- Three pages from the newest materialization, and one from the 101st oldest.
WITH numbered AS (
    SELECT id, asset_key, ts, row_number() OVER (ORDER BY id DESC) - 1 AS newer,
        row_number() OVER (ORDER BY id) - 1 AS older
    FROM event_logs
    WHERE event_type = 'ASSET_MATERIALIZATION'
)
SELECT page_name, CAST(place AS INT) AS place, id, asset_key, ts,
    count(*) OVER (PARTITION BY page_name) = 200 AS has_more
FROM (
    SELECT 'newest_' || (newer // 200 + 1) AS page_name, newer % 200 + 1 AS place, * FROM numbered WHERE newer < 600
    UNION ALL
    SELECT 'offset', older - 99, * FROM numbered WHERE older BETWEEN 100 AND 299
)
