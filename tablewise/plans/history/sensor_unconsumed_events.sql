-- The writes past each sensor's cursor.
-- uses: live_writes
SELECT t.instigator, t.asset_key, w.partition_key, max(w.id) AS event_id, arg_max(w.run_id, w.id) AS run_id,
    count(*) AS n_new
FROM (FROM job_ticks QUALIFY id = max(id) OVER (PARTITION BY instigator, asset_key)) t
JOIN live_writes w ON w.asset_key = t.asset_key AND (t.cursor_id IS NULL OR w.id > t.cursor_id)
GROUP BY 1, 2, 3
