-- The events that no wipe hides.
SELECT e.*
FROM event_logs e LEFT JOIN asset_nodes n USING (asset_key)
WHERE n.wipe_timestamp IS NULL OR e.ts > n.wipe_timestamp
