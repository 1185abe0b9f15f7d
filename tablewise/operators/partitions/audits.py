"""Reconcile the event log against ``schedules.scheduled_windows``, and trace lineage between those windows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    posexplode,
    struct,
    when,
    zip_with,
)

from tablewise.functions.columns import search_sorted_right
from tablewise.operators.joins import enrich_join, join_groups, never_broadcast
from tablewise.operators.layout import spread_out
from tablewise.operators.partitions.schedules import with_calendar_ticks
from tablewise.operators.partitions.spine import PARTITION
from tablewise.session import checkpoint

_WINDOW_MAPPING_COLUMNS = [
    "child_calendar",
    "parent_calendar",
    "start_shift",
    "end_shift",
]


def audit_windows(windows: DataFrame, writes: DataFrame) -> DataFrame:
    """Assign each window or written key a ``state``: ``filled``, ``missing`` or ``unexpected`` (no matching window)."""
    written = (
        writes.select(*PARTITION).dropna().distinct().withColumn("_written", lit(True))
    )
    state = "CASE WHEN ordinal IS NULL THEN 'unexpected' WHEN _written THEN 'filled' ELSE 'missing' END AS state"
    return windows.join(written, PARTITION, "full").selectExpr(*windows.columns, state)


def calendar_edges(assets: DataFrame, deps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the edges between assets with a ``calendar`` into mappable edges and those with mismatched time zones."""
    edges = deps.select("child", "parent", "start_shift", "end_shift").fillna(0)
    for side in ("child", "parent"):
        edges = join_groups(
            edges,
            assets.selectExpr(f"asset_key AS {side}", f"calendar AS {side}_calendar"),
            [side],
        )
    zones = {
        f"{side}_zone": col(f"{side}_calendar.schedule.zone")
        for side in ("child", "parent")
    }
    edges = checkpoint(edges).withColumns(zones)
    rejected = edges.filter("child_zone != parent_zone").select(
        "child", "parent", *zones
    )
    return edges.filter("child_zone = parent_zone").drop(*zones), rejected


def window_inputs(edges: DataFrame, audit: DataFrame, as_of: datetime) -> DataFrame:
    """Return the parent windows read, and how many are missing, per ``calendar_edges`` edge and child window.

    The child window's bounds are offset by ``start_shift`` and ``end_shift`` ticks of its own calendar, and it reads
    every parent window that overlaps the result. Those windows are contiguous, so the counts are derived from running
    totals at the two endpoints.
    """
    ranges = _overlapped_ranges(
        spread_out(
            edges.select(*_WINDOW_MAPPING_COLUMNS).distinct(), _WINDOW_MAPPING_COLUMNS
        ),
        as_of,
    )
    input_ranges = checkpoint(
        enrich_join(
            spread_out(edges, ["child", "parent"]), ranges, _WINDOW_MAPPING_COLUMNS
        )
        .select("child", "parent", posexplode("ranges").alias("child_no", "range"))
        .selectExpr(
            "child",
            "parent",
            "child_no",
            "range.*",
            "greatest(range.last - range.first + 1L, 0) AS n_read",
        )
    )
    # Each window partition is bounded by the number of ticks in the asset's calendar, regardless of log size.
    window_spec = Window.partitionBy("asset_key").orderBy("ordinal")
    is_missing = (col("state") == "missing").cast("long")
    windows = audit.filter("ordinal IS NOT NULL").withColumn(
        "last_missing", F.sum(is_missing).over(window_spec)
    )
    windows = never_broadcast(
        checkpoint(
            windows.withColumn("first_missing", col("last_missing") - is_missing)
        )
    )

    matched = input_ranges.filter("n_read > 0")
    for bound in ("first", "last"):
        exprs = (
            "asset_key AS parent",
            f"ordinal AS {bound}",
            f"partition_key AS {bound}_parent_key",
            f"{bound}_missing",
        )
        matched = matched.join(windows.selectExpr(*exprs), ["parent", bound])
    children = windows.selectExpr(
        "asset_key AS child", "ordinal AS child_no", "partition_key AS child_key"
    )
    n_missing = "coalesce(last_missing - first_missing, 0) AS n_missing"
    return (
        matched.unionByName(input_ranges.filter("n_read = 0"), allowMissingColumns=True)
        .join(children, ["child", "child_no"])
        .selectExpr(
            "child",
            "parent",
            "child_key",
            "n_read",
            n_missing,
            "first_parent_key",
            "last_parent_key",
        )
    )


def _overlapped_ranges(mappings: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the ordinals of the ``first`` and ``last`` parent windows that each child window reads."""

    def get_window_starts(shift: Column | int) -> Column:
        return when(
            col("n_windows") > 0,
            F.slice("ticks", col("first_tick") + 1 + shift, "n_windows"),
        )

    def find_overlap(start: Column, end: Column) -> Column:
        n_started = search_sorted_right(
            col("parent_starts"), end - expr("INTERVAL 1 MICROSECOND")
        )
        first = search_sorted_right(col("parent_ends"), start)
        return struct(
            first.alias("first"),
            when(start < end, n_started - 1).otherwise(-1).alias("last"),
        )

    parents = with_calendar_ticks(mappings, "parent_calendar", as_of)
    bounds = {
        "parent_starts": coalesce(get_window_starts(0), array()),
        "parent_ends": coalesce(get_window_starts(1), array()),
    }
    margin = greatest(F.abs("start_shift"), F.abs("end_shift"))
    calendar_pairs = checkpoint(
        with_calendar_ticks(
            parents.withColumns(bounds), "child_calendar", as_of, margin
        )
    )
    ranges = zip_with(
        get_window_starts(col("start_shift")),
        get_window_starts(col("end_shift") + 1),
        find_overlap,
    )
    return checkpoint(
        calendar_pairs.select(*_WINDOW_MAPPING_COLUMNS, ranges.alias("ranges"))
    )
