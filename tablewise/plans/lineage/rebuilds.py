"""Reports on downstream impact, provenance, staleness and backfill progress."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewise.datasets import load, load_tables
from tablewise.functions.columns import literal
from tablewise.operators.history.events import (
    MATERIALIZATION,
    OBSERVATION,
    asset_events,
)
from tablewise.operators.lineage import backfills, partition_graph, ranges
from tablewise.operators.lineage.provenance import input_records, logical_versions
from tablewise.operators.lineage.selection import declared_edges
from tablewise.operators.lineage.staleness import assess_staleness, root_causes
from tablewise.plans import AS_OF

PROVENANCE_TABLES = ("event_logs", "asset_event_tags", "asset_nodes", "asset_deps")


def partition_impact(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 4, 13),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return partitions materialized at or after ``since``, and all downstream partitions with their distance."""
    log, assets, deps = load_tables(
        spark, data_dir, "event_logs", "asset_nodes", "asset_deps"
    )
    changes = asset_events(
        log.filter(col("ts") >= literal(since)), assets, MATERIALIZATION
    )
    return ranges.partition_impact(changes, assets, deps, as_of)


def unreconciled_partitions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return partitions that are missing or older than one of their inputs, and all partitions downstream of them."""
    log, assets, deps = load_tables(
        spark, data_dir, "event_logs", "asset_nodes", "asset_deps"
    )
    return partition_graph.unreconciled_partitions(log, assets, deps, as_of)


def backfill_progress(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize the targeted, requested, materialized, failed and running partitions per backfill and asset."""
    activity = backfills.backfill_activity(
        *load_tables(spark, data_dir, "event_logs", "runs", "run_tags")
    )
    targets, assets, deps = load_tables(
        spark, data_dir, "backfill_targets", "asset_nodes", "asset_deps"
    )
    return backfills.backfill_progress(targets, activity, assets, deps, as_of)


def backfill_downstream_ranges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the partition ranges to rebuild for each backfill: its targets and their downstream dependents."""
    targets, assets, deps = load_tables(
        spark, data_dir, "backfill_targets", "asset_nodes", "asset_deps"
    )
    return ranges.downstream_ranges(targets, assets, deps, as_of, by=["backfill_id"])


def materialization_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input record that each materialization consumed from each parent asset."""
    log, tags, assets, deps = load_tables(spark, data_dir, *PROVENANCE_TABLES)
    return input_records(
        asset_events(log, assets, MATERIALIZATION, OBSERVATION),
        tags,
        declared_edges(assets, deps),
    )


def data_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each materialization's logical version from its code version and input versions."""
    return logical_versions(load(spark, data_dir, "asset_event_tags"))


def stale_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each asset as MISSING, STALE or FRESH."""
    return assess_staleness(*load_tables(spark, data_dir, *PROVENANCE_TABLES)).statuses


def stale_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the causes of staleness for each stale asset: code changes, dependency changes or newer upstream data."""
    return assess_staleness(*load_tables(spark, data_dir, *PROVENANCE_TABLES)).causes


def stale_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each asset's staleness upstream to its distinct root causes."""
    return root_causes(stale_causes(spark, data_dir))
