"""Partition status reports: totals, timelines and grids."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewise.datasets import load, load_tables
from tablewise.operators.history import status
from tablewise.operators.partitions.spine import (
    PARTITIONED,
    TIME_ONLY,
    TWO_DIMENSIONAL,
    partitions,
)
from tablewise.plans import AS_OF


def _load_partition_statuses(
    spark: SparkSession, data_dir: str, asset_filter: str, as_of: datetime
) -> DataFrame:
    log, runs, assets = load_tables(
        spark, data_dir, "event_logs", "runs", "asset_nodes"
    )
    return status.partition_statuses(
        partitions(assets.filter(asset_filter), as_of),
        status.partition_activity(log, assets),
        runs,
    )


def unfinished_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partitions whose latest planned materialization was not completed by the run that planned it."""
    return status.unfinished_attempts(
        status.partition_activity(
            *load_tables(spark, data_dir, "event_logs", "asset_nodes")
        )
    )


def partition_status_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count each asset's materialized, failed, in-progress and missing partitions."""
    assets = load(spark, data_dir, "asset_nodes").filter(PARTITIONED)
    return status.status_totals(
        assets, _load_partition_statuses(spark, data_dir, PARTITIONED, as_of)
    )


def partition_status_ranges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each time-only asset's timeline as non-overlapping, single-status ranges."""
    ranges = status.status_ranges(
        _load_partition_statuses(spark, data_dir, TIME_ONLY, as_of)
    )
    return ranges.select(
        "asset_key", "first_key", "last_key", "status", "range_start", "range_end"
    )


def partition_status_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each two-dimensional asset's status grid, merging consecutive windows with identical statuses."""
    return status.status_grid(
        _load_partition_statuses(spark, data_dir, TWO_DIMENSIONAL, as_of)
    )
