-- The windows of time-only assets before the first unfilled one, with the id at which all up to there were filled.
-- uses: filled_partitions
SELECT asset_key, window_end, max(filled_by) OVER so_far AS reached_by
FROM filled_partitions
WHERE shape = 'time'
WINDOW so_far AS (PARTITION BY asset_key ORDER BY ordinal)
QUALIFY count(filled_by) OVER so_far = ordinal + 1
