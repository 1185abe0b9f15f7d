-- The runs of the assets under two prefixes.
-- uses: live_events
SELECT asset_key, run_id, row_number() OVER (PARTITION BY asset_key ORDER BY max(ts) DESC, run_id) AS place,
    max(ts) AS last_event_at,
    max(max(id) FILTER (event_type = 'ASSET_MATERIALIZATION')) OVER (PARTITION BY asset_key) AS last_materialization_id
FROM live_events
WHERE event_type IN ('ASSET_MATERIALIZATION', 'ASSET_MATERIALIZATION_PLANNED', 'ASSET_OBSERVATION')
    AND split_part(asset_key, '/', 1) IN ('finance', 'core')
GROUP BY asset_key, run_id
