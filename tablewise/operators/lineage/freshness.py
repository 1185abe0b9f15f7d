"""Freshness policies: limit an asset's data lag to ``max_lag_minutes``, either continuously or daily at ``due_hour``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from tablewise.functions.columns import literal
from tablewise.functions.missing import nan_to_null
from tablewise.functions.times import last_daily_tick, minutes_between
from tablewise.operators.joins import union_all
from tablewise.operators.lineage.data_time import complete_through
from tablewise.operators.lineage.selection import declared_edges
from tablewise.operators.partitions.calendars import Calendar, assign_partitions
from tablewise.operators.partitions.schedules import scheduled_times
from tablewise.operators.partitions.spine import (
    PARTITION,
    PARTITIONED,
    TIME_ONLY,
    time_windows,
)
from tablewise.session import checkpoint


def filter_assets_with_policy(assets: DataFrame) -> DataFrame:
    """Return the assets that have a freshness policy."""
    return assets.filter(nan_to_null("max_lag_minutes").isNotNull())


def root_assets(assets: DataFrame, deps: DataFrame) -> DataFrame:
    """Return unpartitioned non-source assets with no tracked parent. Their data time is their last write time."""
    with_tracked_parent = (
        declared_edges(assets, deps)
        .filter("parent_has_records")
        .selectExpr("child AS asset_key")
        .distinct()
    )
    return assets.filter(f"NOT is_source AND NOT {PARTITIONED}").join(
        with_tracked_parent, "asset_key", "left_anti"
    )


def due_time(evaluated_at: Column) -> Column:
    """Return the policy's most recent deadline: its latest daily tick, or ``evaluated_at`` if ``due_hour`` is null."""
    tick = last_daily_tick(
        evaluated_at, col("due_hour"), coalesce("tz_name", lit("UTC"))
    )
    return when(col("due_hour").isNull(), evaluated_at).otherwise(tick)


def minutes_overdue() -> Column:
    """Return the minutes ``data_time`` lags ``due_at`` beyond the policy limit, or null if there is no data time."""
    excess_lag = minutes_between("data_time", "due_at") - col("max_lag_minutes")
    return when(excess_lag < 0, 0.0).otherwise(excess_lag)


def direct_data_times(
    writes: DataFrame, assets: DataFrame, deps: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the ``data_time`` of time-only and root assets that have a policy. These need no lineage traversal."""
    last_writes = writes.groupBy("asset_key").agg(max_by("ts", "id").alias("data_time"))
    roots = (
        filter_assets_with_policy(root_assets(assets, deps))
        .select("asset_key")
        .join(last_writes, "asset_key", "left")
    )
    return roots.unionByName(
        complete_through(
            writes,
            filter_assets_with_policy(assets).filter("NOT is_source"),
            as_of,
            data_time=None,
        )
    )


def freshness_report(
    data_times: DataFrame,
    assets: DataFrame,
    as_of: datetime,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Evaluate each ``data_time`` against its asset's policy, adding ``due_at`` and ``minutes_overdue``.

    If ``calendar`` is given, data is due at that calendar's ticks instead of at each asset's ``due_hour``.
    """
    report = (
        filter_assets_with_policy(assets)
        .join(data_times, "asset_key")
        .withColumn("evaluated_at", literal(as_of))
    )
    if calendar is None:
        report = report.withColumn("due_at", due_time(col("evaluated_at")))
    else:
        report = assign_partitions(report, "evaluated_at", calendar).withColumnRenamed(
            "window_start", "due_at"
        )
    return report.select(
        "asset_key", "data_time", "due_at", minutes_overdue().alias("minutes_overdue")
    )


def deadline_history(
    writes: DataFrame, policies: DataFrame, since: datetime, as_of: datetime
) -> DataFrame:
    """Compute how overdue each time-only asset was at every tick of its ``schedule``, using the writes up to that tick.

    A window counts as complete once it and all earlier windows have been written. Completion times and deadlines are
    unioned and sorted per asset, which avoids joining deadlines to windows.
    """
    policies = checkpoint(filter_assets_with_policy(policies).filter(TIME_ONLY))
    first_writes = writes.groupBy(*PARTITION).agg(F.min("ts").alias("filled_at"))
    # Each window partition is bounded by the asset's number of calendar and schedule ticks, regardless of log size.
    asset_window = Window.partitionBy("asset_key")
    running_window = asset_window.orderBy("ordinal")
    is_contiguous = count("filled_at").over(running_window) == col("ordinal") + 1
    completions = (
        time_windows(policies, as_of)
        .join(first_writes, PARTITION, "left")
        .select(
            "asset_key",
            "window_end",
            when(is_contiguous, F.max("filled_at").over(running_window)).alias(
                "due_at"
            ),
        )
        .dropna()
    )
    deadlines = scheduled_times(
        policies.select("asset_key", "max_lag_minutes", "schedule"),
        since,
        as_of,
        "due_at",
    )
    return (
        union_all([completions, deadlines.drop("schedule")])
        .withColumn(
            "data_time", F.max("window_end").over(asset_window.orderBy("due_at"))
        )
        .filter("window_end IS NULL")
        .select(
            "asset_key",
            "due_at",
            "data_time",
            minutes_overdue().alias("minutes_overdue"),
        )
    )
