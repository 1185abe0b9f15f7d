-- Whether each asset is missing, stale or fresh.
-- uses: staleness_causes
SELECT asset_key, CASE
    WHEN NOT is_source AND event_id IS NULL THEN 'MISSING'
    WHEN asset_key IN (SELECT asset_key FROM staleness_causes) THEN 'STALE'
    ELSE 'FRESH'
END AS status
FROM asset_versions
