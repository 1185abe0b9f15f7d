"""Reports on the lineage of declared assets: structure, impact, staleness and freshness."""
