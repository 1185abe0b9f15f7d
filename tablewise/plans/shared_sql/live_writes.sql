-- The materializations that no wipe hides.
-- uses: live_events
SELECT * FROM live_events WHERE event_type = 'ASSET_MATERIALIZATION' AND asset_key IS NOT NULL
