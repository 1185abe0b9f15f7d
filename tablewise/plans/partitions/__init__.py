"""Reports on the partitions of declared assets: coverage, materialization status and dependency mappings."""
