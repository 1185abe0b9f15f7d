-- The unwiped materializations of non-sources and observations of observable sources.
-- uses: live_events, shaped_assets
SELECT e.id, e.asset_key, e.ts, n.is_source, n.shape
FROM live_events e JOIN shaped_assets n USING (asset_key)
WHERE e.event_type = CASE WHEN NOT n.is_source THEN 'ASSET_MATERIALIZATION'
    WHEN n.is_observable THEN 'ASSET_OBSERVATION' END
