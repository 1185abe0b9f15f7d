-- The roots of failed runs.
-- uses: current_run_tags
SELECT coalesce(t.tag_value, r.run_id) AS root_run_id, root.status AS root_status,
    1 + count(*) FILTER (t.tag_value <> r.run_id) AS group_size,
    list(r.run_id ORDER BY r.id DESC) FILTER (r.status = 'FAILURE') AS failed_run_ids
FROM runs r
LEFT JOIN current_run_tags t ON t.run_id = r.run_id AND t.tag_key = 'sys/root_run_id'
LEFT JOIN runs root ON root.run_id = coalesce(t.tag_value, r.run_id)
GROUP BY 1, 2
HAVING bool_or(r.status = 'FAILURE')
