-- The lists that the requests of all ticks leave.
-- uses: dynamic_lists
SELECT * FROM dynamic_lists
