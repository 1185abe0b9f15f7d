"""Partition status: materialized, failed, in progress or missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    struct,
    when,
)

from tablewise.operators.history.events import MATERIALIZATION, PLANNED, asset_events
from tablewise.operators.history.runs import FINISHED_STATUSES
from tablewise.operators.joins import never_broadcast
from tablewise.operators.partitions.coverage import compact_key_ranges
from tablewise.operators.partitions.spine import PARTITION

# Ordered from highest to lowest precedence.
STATUSES = ("MATERIALIZING", "FAILED", "MATERIALIZED")

_HAS_UNFINISHED_ATTEMPT = (
    "planned IS NOT NULL AND NOT planned.run_id <=> written.run_id"
)


def partition_activity(log: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the latest ``planned`` and ``written`` events per asset partition, as ``(id, run_id)`` structs."""
    events = asset_events(log, assets, PLANNED, MATERIALIZATION).filter(
        "partition_key IS NOT NULL"
    )
    event = struct("id", "run_id")
    is_planned = col("event_type") == PLANNED
    return merge_activity(
        events.withColumns(
            {"planned": when(is_planned, event), "written": when(~is_planned, event)}
        )
    )


def merge_activity(activity: DataFrame) -> DataFrame:
    """Merge partition activity from multiple log segments. Order and duplicates do not affect the result."""
    return activity.groupBy(*PARTITION).agg(
        F.max("planned").alias("planned"), F.max("written").alias("written")
    )


def unfinished_attempts(activity: DataFrame) -> DataFrame:
    """Return planned partitions whose latest materialization is missing or is not from the latest planned run."""
    return activity.filter(_HAS_UNFINISHED_ATTEMPT).selectExpr(
        *PARTITION, "planned.run_id", "planned.id AS event_id"
    )


def with_status(activity: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a ``status`` column, which is null for missing partitions.

    A partition with an unfinished attempt is FAILED if the run failed, or MATERIALIZING if the run is not known to
    have finished. Both take precedence over an earlier materialization.
    """
    outcomes = runs.filter(col("status").isin(*FINISHED_STATUSES)).selectExpr(
        "run_id AS _run", "status AS _outcome"
    )
    status_expr = f"""CASE
        WHEN {_HAS_UNFINISHED_ATTEMPT} AND _outcome = 'FAILURE' THEN 'FAILED'
        WHEN {_HAS_UNFINISHED_ATTEMPT} AND _outcome IS NULL THEN 'MATERIALIZING'
        WHEN written IS NOT NULL THEN 'MATERIALIZED'
    END AS status"""
    # Fall back to the materialization's run ID so that unplanned partitions don't skew the join on a null key.
    attempts = activity.withColumn("_run", coalesce("planned.run_id", "written.run_id"))
    return attempts.join(outcomes, "_run", "left").selectExpr(
        *activity.columns, status_expr
    )


def partition_statuses(
    spine: DataFrame, activity: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add ``status`` to each row of a partition spine; see ``with_status``."""
    return never_broadcast(spine).join(
        with_status(activity, runs).select(*PARTITION, "status"), PARTITION, "left"
    )


def status_totals(assets: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return ``n_partitions`` and counts by status for each asset. Assets without partitions get all zeros."""
    status = col("status")
    totals = statuses.groupBy("asset_key").agg(
        count("*").alias("n_partitions"),
        *[
            count_if(status == name).alias(f"n_{name.lower()}")
            for name in reversed(STATUSES)
        ],
        count_if(status.isNull()).alias("n_missing"),
    )
    return assets.select("asset_key").join(totals, "asset_key", "left").fillna(0)


def status_ranges(statuses: DataFrame) -> DataFrame:
    """Merge consecutive partitions with the same status into ranges. Missing partitions are omitted and end a range."""
    return compact_key_ranges(statuses.filter("status IS NOT NULL"), ["status"])


def status_grid(statuses: DataFrame) -> DataFrame:
    """For two-dimensional assets, merge consecutive time windows into ranges where no static key changes status.

    Each range lists its static keys by status. Array sizes are bounded by the asset's number of static keys.
    """
    keys_by_status = {
        f"{name.lower()}_keys": sort_array(
            collect_list(when(col("status") == name, col("static_key")))
        )
        for name in reversed(STATUSES)
    }
    windows = (
        statuses.filter("status IS NOT NULL")
        .groupBy("asset_key", "window_no", "time_key", "window_start", "window_end")
        .agg(*[keys.alias(name) for name, keys in keys_by_status.items()])
        .withColumnsRenamed({"window_no": "ordinal", "time_key": "partition_key"})
    )
    return compact_key_ranges(windows, list(keys_by_status)).select(
        "asset_key", "first_key", "last_key", *keys_by_status
    )
