-- Every window of every item, against the same number of words wherever a document has the window's first word.
WITH texts AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
windows AS MATERIALIZED (
    SELECT is_item, id, start,
        list(word) OVER (PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM (SELECT is_item, id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts)
),
hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item_id, unnest(range(d.start, d.start + len(i.phrase))) AS position
    FROM windows d JOIN windows i ON d.phrase[1] = i.phrase[1] AND d.phrase[:len(i.phrase)] = i.phrase
    WHERE NOT d.is_item AND i.is_item AND (i.start = 1 OR len(i.phrase) = 13)
)
SELECT id AS doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
