"""Data quality: value-level checks, table-level contracts and group-level expectations."""
