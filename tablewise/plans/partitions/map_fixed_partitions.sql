-- The reads of edges with a fixed rule, or with exactly one unpartitioned end.
-- uses: partition_reads
SELECT child, parent, child_key, parent_key, coalesce(mapping_kind, 'all') AS kind
FROM partition_reads JOIN shaped_edges USING (child, parent)
WHERE mapping_kind IS NOT NULL OR (child_shape = 'unpartitioned') <> (parent_shape = 'unpartitioned')
