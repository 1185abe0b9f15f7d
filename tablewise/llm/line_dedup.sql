-- Every line is spelled out. One goes if its key is long enough and a document with a lower id has that key too.
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
keyed AS (
    SELECT doc_id, position, line, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT doc_id, generate_subscripts(lines, 1) AS position, unnest(lines) AS line FROM split)
),
judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS is_dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
