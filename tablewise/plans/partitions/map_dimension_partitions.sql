-- The reads of edges between partitioned assets with a two-dimensional end.
-- uses: partition_reads
SELECT child, parent, child_key, parent_key
FROM partition_reads JOIN shaped_edges USING (child, parent)
WHERE mapping_kind IS NULL AND 'two_dimensional' IN (child_shape, parent_shape)
    AND 'unpartitioned' NOT IN (child_shape, parent_shape)
