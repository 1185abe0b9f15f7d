"""Partition calendars, expected asset partitions and partition mappings."""
