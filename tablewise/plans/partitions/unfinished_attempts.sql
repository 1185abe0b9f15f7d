-- The planned writes that were not followed through.
-- uses: open_attempts
SELECT * FROM open_attempts
