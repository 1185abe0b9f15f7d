-- The bodies that are complete JSON objects.
SELECT id, document
FROM (SELECT id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS document FROM event_logs)
WHERE json_type(document) = 'OBJECT'
