"""Partition coverage reports that compare expected partitions with the keys in the event log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode, sequence

from tablewise.datasets import load, load_tables
from tablewise.operators.history.events import MATERIALIZATION, asset_events
from tablewise.operators.lineage.backfills import backfill_partitions
from tablewise.operators.partitions import coverage, spine
from tablewise.operators.partitions.dimensions import dimension_from_table, status_runs
from tablewise.operators.partitions.dynamic import apply_requests, partition_requests
from tablewise.operators.partitions.spine import PARTITION, PARTITIONED
from tablewise.plans import AS_OF
from tablewise.session import checkpoint
from tablewise.sources.outputs import publish_output
from tablewise.sources.tables import (
    read_table,
    replace_table,
    create_scratch_schema,
    table_exists,
)


def asset_partition_spine(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate the expected time windows for each asset from its calendar."""
    return spine.time_windows(load(spark, data_dir, "asset_nodes"), as_of).drop(
        "previous_key", "next_key"
    )


def resolve_partition_keys(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Validate the logged time partition keys, and resolve the window and adjacent keys of each valid key."""
    return spine.resolve_time_keys(
        *load_tables(spark, data_dir, "event_logs", "asset_nodes"), as_of
    )


def multi_partition_keys(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Split and validate the expected and logged composite keys of two-dimensional assets."""
    return spine.audit_composite_keys(
        *load_tables(spark, data_dir, "event_logs", "asset_nodes"), as_of
    )


def expand_backfill_ranges(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Expand each backfill's target ranges into partitions. Ranges matching no partition are written to ``output``."""
    expanded = backfill_partitions(
        *load_tables(spark, data_dir, "backfill_targets", "asset_nodes"), as_of
    )
    publish_output(expanded.rejected, output, "rejected_ranges")
    return expanded.partitions.select("backfill_id", *PARTITION, "ordinal")


def materialized_key_ranges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Collapse each asset's materialized partitions into maximal ranges of consecutive keys."""
    log, assets = load_tables(spark, data_dir, "event_logs", "asset_nodes")
    logged_keys = (
        asset_events(log, assets, MATERIALIZATION).select(*PARTITION).distinct()
    )
    materialized = spine.partitions(assets.filter(PARTITIONED), as_of).join(
        logged_keys, PARTITION, "left_semi"
    )
    return coverage.compact_key_ranges(materialized).select(
        "asset_key", "first_key", "last_key", "n_partitions"
    )


def _missing(log: DataFrame, assets: DataFrame, as_of: datetime) -> DataFrame:
    expected = spine.partitions(assets.filter(PARTITIONED), as_of).select(
        *PARTITION, "ordinal"
    )
    return coverage.missing_partitions(
        expected, asset_events(log, assets, MATERIALIZATION)
    )


def missing_partitions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Return expected partitions that were never materialized, and write per-asset completeness to ``output``."""
    log, assets = load_tables(spark, data_dir, "event_logs", "asset_nodes")
    missing = checkpoint(_missing(log, assets, as_of))
    publish_output(
        coverage.completeness(assets.filter(PARTITIONED), missing),
        output,
        "completeness",
    )
    return missing


def asset_completeness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the missing partition count and a completeness flag for each partitioned asset."""
    log, assets = load_tables(spark, data_dir, "event_logs", "asset_nodes")
    return coverage.completeness(
        assets.filter(PARTITIONED), _missing(log, assets, as_of)
    )


def update_partition_registry(ticks: DataFrame, table: str) -> DataFrame:
    """Apply partition requests from new ticks to the registry table, creating it if it does not exist."""
    spark = ticks.sparkSession
    registry = read_table(spark, table) if table_exists(spark, table) else None
    return replace_table(apply_requests(partition_requests(ticks), registry), table)


def dynamic_partition_registry(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Build the dynamic partition registry from sensor requests and store it for incremental updates."""
    table = f"{schema or create_scratch_schema(spark, 'partitions')}.dynamic_partitions"
    return update_partition_registry(load(spark, data_dir, "job_ticks"), table).drop(
        "added_at"
    )


def daily_list_gaps(
    registry_table: str, materializations: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each day's materialized and missing key ranges for assets partitioned by dynamic key and by day.

    ``registry_table`` is the table written by ``update_partition_registry``. ``materializations`` must have the
    columns ``partitions_def``, ``batch`` (the dynamic key) and ``day``. The current state of the registry is used, so
    keys that have since been deleted are excluded.
    """
    registry = read_table(materializations.sparkSession, registry_table)
    keys = registry.selectExpr(
        "partitions_def AS asset_key", "partition_key AS key", "ordinal"
    )
    days = posexplode(
        sequence(lit(first_day), lit(last_day)).cast("array<string>")
    ).alias("ordinal", "key")
    dimensions = {
        "batch": dimension_from_table(keys, ["ordinal"], by=["asset_key"]),
        "day": keys.select("asset_key").distinct().select("asset_key", days),
    }
    materialized = materializations.selectExpr(
        "partitions_def AS asset_key", "batch", "CAST(day AS STRING) AS day"
    )
    ranges = status_runs(dimensions, materialized, along="batch")
    return ranges.selectExpr(
        "asset_key AS partitions_def", "first_key", "last_key", "status", "n_partitions"
    )
