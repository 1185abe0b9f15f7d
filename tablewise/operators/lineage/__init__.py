"""Asset lineage reports: selection, impact, staleness and freshness. These reports never launch runs."""
