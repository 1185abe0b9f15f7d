"""School census jobs: analysis, models, data quality checks and table maintenance."""
