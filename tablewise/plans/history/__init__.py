"""Jobs that process orchestrator metadata: the event log, runs, tags and ticks."""
