-- Why each stale asset is stale.
-- uses: staleness_causes
SELECT * FROM staleness_causes
