"""Build the partition spine: the expected partitions of each asset.

An asset with a ``grain`` has one partition per time window, and one with ``static_keys`` has one per distinct key,
in list order. An asset with both has every ``window key|static key`` combination, ordered by time first. An asset
with neither has a single partition with a null key.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    posexplode,
    replace,
    substring_index,
    when,
)

from tablewise.functions.columns import ColumnOrName
from tablewise.operators.joins import enrich_join, measured_checkpoint, never_broadcast
from tablewise.operators.layout import spread_out
from tablewise.operators.partitions.asset_calendars import (
    CALENDAR_EXPR,
    window_keys,
    window_starts,
    with_ticks,
)

# SQL predicates for filtering the assets table.
TIME_ONLY = "grain IS NOT NULL AND static_keys IS NULL"
STATIC_ONLY = "grain IS NULL AND static_keys IS NOT NULL"
TWO_DIMENSIONAL = "grain IS NOT NULL AND static_keys IS NOT NULL"
PARTITIONED = "(grain IS NOT NULL OR static_keys IS NOT NULL)"

PARTITION = ["asset_key", "partition_key"]
KEY_SEPARATOR = "|"


def build_partition_key(time_key: ColumnOrName, static_key: ColumnOrName) -> Column:
    """Build a partition key from a time key and a static key, either of which may be null."""
    return coalesce(
        concat(time_key, lit(KEY_SEPARATOR), static_key), time_key, static_key
    )


def split_partition_key(key: ColumnOrName) -> tuple[Column, Column]:
    """Split a composite key into its time and static keys; both are null unless it has exactly one separator."""
    has_one_separator = length(key) - length(replace(key, lit(KEY_SEPARATOR))) == 1
    return tuple(
        when(has_one_separator, substring_index(key, KEY_SEPARATOR, side))
        for side in (1, -1)
    )


def calendar_windows(calendars: DataFrame, as_of: datetime) -> DataFrame:
    """Return each distinct ``calendar`` with the ``time_keys``, ``starts`` and ``ends`` of its existing windows."""
    ticks_df = with_ticks(
        spread_out(calendars.select("calendar").distinct(), ["calendar"]),
        "calendar",
        as_of,
    )
    bounds = [
        coalesce(window_starts(shift), array()).alias(name)
        for shift, name in enumerate(["starts", "ends"])
    ]
    return measured_checkpoint(
        ticks_df.select("calendar", window_keys("calendar").alias("time_keys"), *bounds)
    )


def _with_windows(assets: DataFrame, as_of: datetime, *keep: str) -> DataFrame:
    calendars = assets.selectExpr("asset_key", *keep, f"{CALENDAR_EXPR} AS calendar")
    return enrich_join(
        spread_out(calendars, ["asset_key"]),
        calendar_windows(calendars, as_of),
        ["calendar"],
    )


def time_windows(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the windows of each time-partitioned asset: ``ordinal``, key, UTC bounds, and previous and next keys."""
    windows = arrays_zip(
        col("time_keys").alias("partition_key"),
        col("starts").alias("window_start"),
        col("ends").alias("window_end"),
        expr("slice(array_prepend(time_keys, NULL), 1, size(time_keys))").alias(
            "previous_key"
        ),
        expr("slice(time_keys, 2, size(time_keys))").alias("next_key"),
    )
    time_assets = _with_windows(assets.filter("grain IS NOT NULL"), as_of)
    return time_assets.select("asset_key", posexplode(windows)).selectExpr(
        "asset_key", "pos AS ordinal", "col.*"
    )


def partitions(
    assets: DataFrame, as_of: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Return every partition that exists at ``as_of``, with its ``ordinal`` in the asset, dimensions and window.

    ``window_no`` and ``static_no`` are zero-based, and are 0 if the asset does not have that dimension.
    """
    exploded_df = (
        _with_windows(
            assets, as_of, *keep, "array_distinct(static_keys) AS static_keys"
        )
        .selectExpr(
            "*",
            "posexplode(arrays_zip(time_keys, starts, ends)) AS (window_no, _window)",
        )
        .selectExpr(
            "*",
            "posexplode(coalesce(static_keys, array(NULL))) AS (static_no, static_key)",
        )
        .withColumn("time_key", col("_window.time_keys"))
        .withColumns(
            {"window_start": col("_window.starts"), "window_end": col("_window.ends")}
        )
    )
    return exploded_df.select(
        "asset_key",
        build_partition_key("time_key", "static_key").alias("partition_key"),
        expr("window_no * coalesce(array_size(static_keys), 1) + static_no AS ordinal"),
        *[
            "time_key",
            "static_key",
            "window_no",
            "static_no",
            "window_start",
            "window_end",
        ],
        *keep,
    )


def resolve_time_keys(keys: DataFrame, assets: DataFrame, as_of: datetime) -> DataFrame:
    """Resolve each distinct key of a time-only asset to an ``is_valid`` flag, window bounds and adjacent keys.

    A key is valid only if it exactly matches an existing partition key, so keys are never parsed.
    """
    time_assets = assets.filter(TIME_ONLY)
    requested_keys = (
        keys.select(*PARTITION)
        .dropna()
        .distinct()
        .join(time_assets, "asset_key", "left_semi")
    )
    return requested_keys.join(
        never_broadcast(time_windows(time_assets, as_of)), PARTITION, "left"
    ).selectExpr(
        *PARTITION,
        "ordinal IS NOT NULL AS is_valid",
        "window_start",
        "window_end",
        "previous_key",
        "next_key",
    )


def audit_composite_keys(
    events: DataFrame, assets: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each expected or observed key of two-dimensional assets, with its components, validity and event count."""
    composite_assets = assets.filter(TWO_DIMENSIONAL)
    expected_keys = partitions(composite_assets, as_of).select(
        *PARTITION, lit(True).alias("is_valid")
    )
    event_counts = (
        events.dropna(subset=PARTITION)
        .groupBy(*PARTITION)
        .agg(count("*").alias("n_events"))
    )
    time_key, static_key = split_partition_key("partition_key")
    return (
        expected_keys.join(
            event_counts.join(composite_assets, "asset_key", "left_semi"),
            PARTITION,
            "full",
        )
        .fillna({"is_valid": False, "n_events": 0})
        .select(
            *PARTITION,
            time_key.alias("time_key"),
            static_key.alias("static_key"),
            "is_valid",
            "n_events",
        )
    )
