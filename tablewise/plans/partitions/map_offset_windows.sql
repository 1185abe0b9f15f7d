-- The reads of shifted edges between time-only assets.
-- uses: partition_reads
SELECT child, parent, child_key, parent_key
FROM partition_reads JOIN shaped_edges USING (child, parent)
WHERE mapping_kind IS NULL AND child_shape = 'time' AND parent_shape = 'time' AND (start_shift <> 0 OR end_shift <> 0)
