"""Partition sets represented as keys or ranges. A spine is a DataFrame from ``spine.partitions``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, max_by, min_by, when

from tablewise.functions.times import epoch_micros
from tablewise.operators.joins import never_broadcast
from tablewise.operators.layout import spread_out
from tablewise.operators.partitions.spine import PARTITION
from tablewise.operators.running import (
    PREVIOUS_ROW,
    number_rows,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tablewise.session import checkpoint


@dataclass(frozen=True)
class ExpandedRanges:
    """The partitions covered by valid key ranges, and the rejected ranges with the reason in ``problem``."""

    partitions: DataFrame
    rejected: DataFrame


def expand_key_ranges(
    ranges: DataFrame, spine: DataFrame, by: Sequence[str] = ()
) -> ExpandedRanges:
    """Expand each asset's inclusive ``first_key`` to ``last_key`` ranges, following its partition order.

    Partitions from duplicate or overlapping ranges are deduplicated within each ``by`` group.
    """
    spine = never_broadcast(checkpoint(spine))
    resolved = ranges.select(*by, "asset_key", "first_key", "last_key").distinct()
    for bound in ("first", "last"):
        ordinals = spine.selectExpr(
            "asset_key", f"partition_key AS {bound}_key", f"ordinal AS _{bound}"
        )
        resolved = resolved.join(ordinals, ["asset_key", f"{bound}_key"], "left")
    resolved = checkpoint(resolved)
    group_cols = [*by, "asset_key"]
    # Trim the overlap with earlier ranges so that no partition is expanded twice.
    previous_max_end = running_max("_last", PREVIOUS_ROW)
    trimmed = with_running_aggregates(
        resolved.filter("_first <= _last"),
        group_cols,
        ["_first", "_last"],
        _reached=previous_max_end,
    )
    trimmed = trimmed.withColumn(
        "_first", expr("greatest(_first, _reached + 1)")
    ).filter("_first <= _last")
    expanded = spread_out(trimmed, [*group_cols, "_first"]).selectExpr(
        *group_cols, "explode(sequence(_first, _last)) AS ordinal"
    )
    problem_expr = """CASE WHEN _first IS NULL THEN 'unknown_first_key' WHEN _last IS NULL THEN 'unknown_last_key'
        WHEN _first > _last THEN 'reversed' END AS problem"""
    return ExpandedRanges(
        partitions=expanded.join(spine, ["asset_key", "ordinal"]).select(
            *by, *spine.columns
        ),
        rejected=resolved.selectExpr(
            *by, "asset_key", "first_key", "last_key", problem_expr
        ).dropna(subset=["problem"]),
    )


def compact_key_ranges(partitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge spine rows into maximal ranges of consecutive partitions with the same ``by`` values.

    Each range has an inclusive ``first_key`` and ``last_key``, and ``n_partitions``. If the input has time window
    columns, each range also has ``range_start`` and ``range_end``.
    """
    group_cols = ["asset_key", *by]
    window_cols = [
        name for name in ("window_start", "window_end") if name in partitions.columns
    ]
    partitions = checkpoint(
        partitions.select(*group_cols, "partition_key", "ordinal", *window_cols)
    )
    # Gaps and islands: the ordinal minus the row number is constant across consecutive partitions.
    islands = number_rows(partitions, ["ordinal"], "_number", group_cols).groupBy(
        *group_cols, expr("ordinal - _number AS _run")
    )
    return islands.agg(
        min_by("partition_key", "ordinal").alias("first_key"),
        max_by("partition_key", "ordinal").alias("last_key"),
        count("*").alias("n_partitions"),
        *(
            [
                F.min("window_start").alias("range_start"),
                F.max("window_end").alias("range_end"),
            ]
            if window_cols
            else []
        ),
    ).drop("_run")


def missing_partitions(spine: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the spine rows whose key is not in ``existing``."""
    return spine.join(existing.select(*PARTITION).distinct(), PARTITION, "left_anti")


def completeness(assets: DataFrame, missing: DataFrame) -> DataFrame:
    """Return each asset's missing partition count, ``n_missing``, and an ``is_complete`` flag."""
    counts = missing.groupBy("asset_key").agg(count("*").alias("n_missing"))
    with_counts = (
        assets.select("asset_key")
        .join(never_broadcast(counts), "asset_key", "left")
        .fillna({"n_missing": 0})
    )
    return with_counts.withColumn("is_complete", col("n_missing") == 0)


def flatten_ranges(
    ranges: DataFrame, by: Sequence[str], priority: Sequence[str]
) -> DataFrame:
    """Flatten half-open time ranges, each with a ``status``, into maximal non-overlapping ranges.

    Where ranges overlap, the status listed first in ``priority`` takes precedence. A sweep line over the distinct
    boundaries counts the open ranges per status, which avoids pairwise range comparisons.
    """
    boundaries = ranges.filter("range_start < range_end").selectExpr(
        *by, "status", "stack(2, range_start, 1, range_end, -1) AS (range_start, _step)"
    )
    status = col("status")
    deltas = [
        F.sum(when(status == name, col("_step"))).alias(f"_step_{i}")
        for i, name in enumerate(priority)
    ]
    open_counts = {
        f"_open_{index}": running_sum(f"_step_{index}")
        for index in range(len(priority))
    }
    with_counts = with_running_aggregates(
        checkpoint(boundaries.groupBy(*by, "range_start").agg(*deltas)),
        by,
        ["range_start"],
        **open_counts,
    )
    new_status, old_status = [
        coalesce(
            *[
                when(expr(is_open.format(index)), name)
                for index, name in enumerate(priority)
            ]
        )
        for is_open in ("_open_{0} > 0", "_open_{0} > coalesce(_step_{0}, 0)")
    ]
    changes = checkpoint(
        with_counts.filter(~new_status.eqNullSafe(old_status)).select(
            *by, new_status.alias("status"), "range_start"
        )
    )
    flattened = with_running_aggregates(
        changes,
        by,
        [-epoch_micros("range_start")],
        range_end=running_min("range_start", PREVIOUS_ROW),
    )
    return flattened.filter(status.isNotNull())
