"""Propagate partition ranges downstream to find what a change affects and what a backfill must rebuild.

The traversal state is one row per reached asset, holding its merged ranges. Each step maps the new ranges through the
asset's links, using two lookups in the child's calendar regardless of range length. Years of hourly partitions thus
cost the same as one, and unreached partitions are never expanded into rows. Self-dependencies need no extra steps.

A link states that the parent's windows ``from_window`` to ``to_window``, for one or any ``parent_static`` key, are read
by a block of child partitions bounded by ``BLOCK_COLUMNS``. Its ``timing`` selects which windows in the block read
them: those that ``overlap``, those with the same ``key``, or ``all``.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    sequence,
    struct,
    udf,
    when,
)

from tablewise.functions.times import epoch_micros, to_utc
from tablewise.operators.joins import SaltedFacts, fits_broadcast, measured_checkpoint
from tablewise.operators.layout import spread_out
from tablewise.operators.lineage.intervals import (
    ANY_STATIC_KEY,
    RANGE_SCHEMA,
    RUNS_SCHEMA,
    consecutive_runs,
    merge_min_distance_ranges,
)
from tablewise.operators.partitions.grid import PartitionGrid, key_at, window_number_at
from tablewise.operators.partitions.mappings import (
    BLOCK_COLUMNS,
    enrich_edges,
    with_static_pairs,
)
from tablewise.operators.partitions.spine import PARTITION
from tablewise.session import checkpoint, observed_checkpoint

_RANGES_SCHEMA = f"array<{RANGE_SCHEMA}>"
_MAX_DISTANCE = 2**31 - 1
_STEPS_PER_ITERATION = 4
_SOURCE_COLUMNS = ["parent", "parent_static"]
_RULE_COLUMNS = [
    "from_window",
    "to_window",
    *BLOCK_COLUMNS,
    "timing",
    "start_shift",
    "end_shift",
]
_LINK_COLUMNS = [
    *_SOURCE_COLUMNS,
    "child",
    "calendar",
    "parent_calendar",
    *_RULE_COLUMNS,
]
_SAME_SCHEDULE = " AND ".join(
    f"calendar.{field} = parent_calendar.{field}"
    for field in ("grain", "minute", "hour", "day", "zone")
)
_TIMING = f"""CASE
    WHEN kind IN ('all', 'last') OR calendar.grain IS NULL OR parent_calendar.grain IS NULL THEN 'all'
    WHEN kind = 'by_dimension' OR {_SAME_SCHEDULE} THEN 'overlap'
    ELSE 'key'
END"""
_STATIC_BLOCKS = f"""inline(IF(
    kind IN ('by_dimension', 'identity') AND static_keys IS NOT NULL AND parent_static_keys IS NOT NULL,
    transform(_pairs, pair -> struct(
        pair.parent_no AS parent_static, pair.child_no AS first_static, pair.child_no AS last_static
    )),
    array(struct(
        IF(kind = 'last', coalesce(array_size(parent_static_keys), 1) - 1, {ANY_STATIC_KEY}) AS parent_static,
        0 AS first_static,
        final_static AS last_static
    ))
))"""
# The null join key matches no link, which preserves the range for its own asset.
_LOOKUP_KEYS = f"explode(IF(range.is_new, array(NULL, range.first_static, {ANY_STATIC_KEY}), array(NULL)))"
# Explode a range into individual windows only when it must be matched by key.
_START_WINDOWS = "explode(sequence(range.first, IF(timing = 'key', range.last, range.first))) AS opening"
_PARENT_TIME_BOUNDS = [
    "parent_time_keys[opening] AS key",
    "parent_ticks[parent_first_tick + opening] AS first_moment",
    "parent_ticks[parent_first_tick + range.last + 1] - 1 AS last_moment",
]
_CHILD_WINDOW_BOUNDS = """
    greatest(first_window, CASE timing WHEN 'overlap' THEN earliest - end_shift WHEN 'key' THEN latest END),
    least(last_window, CASE timing
        WHEN 'overlap' THEN latest - start_shift
        WHEN 'key' THEN IF(get(time_keys, latest) = key, latest, -1)
    END)"""


class RangeLineage:
    """Asset lineage represented as links between partition ranges, with the partition ``grid`` at ``as_of``."""

    def __init__(self, assets: DataFrame, deps: DataFrame, as_of: datetime) -> None:
        edges = checkpoint(enrich_edges(assets, deps))
        margins = edges.selectExpr(
            "calendar", "greatest(abs(start_shift), abs(end_shift)) AS margin"
        )
        self.grid = PartitionGrid(assets, as_of, margins)
        calendars = self.grid.calendars
        self._parent_calendars = calendars.toDF(
            *[f"parent_{name}" for name in calendars.columns]
        )
        bounded_edges = edges.join(calendars, "calendar").join(
            self._parent_calendars, "parent_calendar"
        )
        bounded_edges = bounded_edges.selectExpr(
            *edges.columns,
            "n_windows - 1 AS final_window",
            "parent_n_windows - 1 AS final_parent_window",
            "coalesce(array_size(static_keys), 1) - 1 AS final_static",
        )
        links = _rule_based_links(bounded_edges).union(
            self._listed_links(bounded_edges)
        )
        has_readers = "parent_static IS NOT NULL AND first_static <= last_static AND first_window <= last_window"
        has_valid_shifts = "timing != 'overlap' OR start_shift <= end_shift"
        self._links = measured_checkpoint(
            links.filter(has_readers).filter(has_valid_shifts)
        )

    def carry(
        self,
        seeds: DataFrame,
        labels: Sequence[str] = (),
        farthest: int = _MAX_DISTANCE,
    ) -> DataFrame:
        """Return the merged ``ranges`` per ``asset_key`` that cover the seeds and everything downstream of them.

        ``seeds`` has ``asset_key``, ``static_no`` and the inclusive window bounds ``first`` and ``last``. Each
        ``labels`` group is propagated independently. Distance is the fewest hops from a seed, capped at ``farthest``.
        """
        propagate = self._stepper(labels, farthest)
        merge = self._merger(labels, farthest)
        seed_range = expr("struct(0, true, static_no, static_no, first, last)").cast(
            RANGE_SCHEMA
        )
        reached = merge(seeds.select(*labels, "asset_key", seed_range.alias("range")))
        while True:
            for _ in range(_STEPS_PER_ITERATION):
                reached = merge(propagate(reached))
            reached, metrics = observed_checkpoint(
                reached, n_open=count_if(array_contains("ranges.is_new", True))
            )
            if not metrics["n_open"]:
                return reached.filter("size(ranges) > 0")

    def _listed_links(self, edges: DataFrame) -> DataFrame:
        """Build a link for each key listed on an edge, or shared by a static and a time-partitioned asset."""
        shapes = "array(child_shape, parent_shape)"
        is_mixed = f"array_contains({shapes}, 'static') AND arrays_overlap({shapes}, array('time', 'two_dimensional'))"
        keys = "IF(kind = 'specific', parent_keys, IF(child_shape = 'static', static_keys, parent_static_keys))"
        keyed_edges = edges.filter(
            f"kind = 'specific' OR kind = 'identity' AND {is_mixed}"
        )
        keyed_edges = keyed_edges.selectExpr(
            "*", f"explode(array_distinct({keys})) AS key"
        )
        located = self.grid.locate(
            self.grid.locate(keyed_edges, "parent", "key", "read"),
            "child",
            "key",
            "namesake",
        )
        full_bounds = dict(
            zip(BLOCK_COLUMNS, ["0", "final_window", "0", "final_static"])
        )
        key_bounds = dict(
            zip(BLOCK_COLUMNS, ["window_no", "window_no", "static_no", "static_no"])
        )
        block_columns = {
            bound: expr(
                f"IF(kind = 'specific', {full_bounds[bound]}, namesake.{key_bounds[bound]})"
            )
            for bound in BLOCK_COLUMNS
        }
        parent_fields = {
            "parent_static": "static_no",
            "from_window": "window_no",
            "to_window": "window_no",
        }
        parent_columns = {
            name: col("read")[field] for name, field in parent_fields.items()
        }
        return located.withColumns(
            {**block_columns, **parent_columns, "timing": lit("all")}
        ).select(_LINK_COLUMNS)

    def _stepper(
        self, labels: Sequence[str], farthest: int
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a function that maps each asset's new ranges to its children and re-emits its own as visited."""
        child_links = self._links.filter("child != parent")
        salted_links = (
            None
            if fits_broadcast(self._links)
            else SaltedFacts(child_links, _SOURCE_COLUMNS)
        )
        visited_range = "struct(range.distance, false, range.first_static, range.last_static, range.first, range.last)"
        child_range = f"struct(least(range.distance + 1, {farthest}), true, first_static, last_static, {_CHILD_WINDOW_BOUNDS})"
        candidate = f"IF(child IS NULL, CAST({visited_range} AS {RANGE_SCHEMA}), CAST({child_range} AS {RANGE_SCHEMA}))"
        end_time = when(col("timing") == "key", _time_in_matching_window()).otherwise(
            col("last_moment")
        )
        window_bounds = (
            f"{window_number_at('first_moment')} AS earliest",
            f"{window_number_at('last_moment')} AS latest",
        )

        def propagate(reached: DataFrame) -> DataFrame:
            ranges = reached.selectExpr(
                *labels, "asset_key AS parent", "explode_outer(ranges) AS range"
            )
            lookups = ranges.selectExpr("*", f"{_LOOKUP_KEYS} AS parent_static")
            joined = (
                salted_links.join(lookups, "right")
                if salted_links
                else lookups.join(broadcast(child_links), _SOURCE_COLUMNS, "left")
            )
            return (
                joined.filter(
                    "parent_static IS NULL OR range.first <= to_window AND range.last >= from_window"
                )
                .selectExpr("*", _START_WINDOWS)
                .join(self._parent_calendars, "parent_calendar", "left")
                .selectExpr(*joined.columns, *_PARENT_TIME_BOUNDS)
                .withColumn("last_moment", end_time)
                .join(self.grid.calendars, "calendar", "left")
                .selectExpr("*", *window_bounds)
                .selectExpr(
                    *labels,
                    "coalesce(child, parent) AS asset_key",
                    f"{candidate} AS range",
                )
            )

        return propagate

    def _merger(
        self, labels: Sequence[str], farthest: int
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a function that groups ranges by asset, calling ``merge_min_distance_ranges`` only if one is new."""
        self_links = self._links.filter("child = parent").groupBy(
            col("child").alias("asset_key")
        )
        self_loops = checkpoint(
            self_links.agg(
                collect_list(struct("parent_static", *_RULE_COLUMNS)).alias("loops")
            )
        )
        self_loops = (
            broadcast(self_loops) if fits_broadcast(self._links) else self_loops
        )
        merge_udf = udf(
            lambda ranges, loops: ranges
            and merge_min_distance_ranges(ranges, loops or [], farthest),
            _RANGES_SCHEMA,
            useArrow=True,
        )
        merged_ranges = merge_udf(
            expr("IF(array_contains(offers.is_new, true), offers, NULL)"), "loops"
        )

        def merge(candidates: DataFrame) -> DataFrame:
            non_empty_ranges = expr(
                "collect_set(IF(range.first <= range.last, range, NULL)) AS offers"
            )
            grouped = (
                candidates.groupBy(*labels, "asset_key")
                .agg(non_empty_ranges)
                .join(self_loops, "asset_key", "left")
            )
            return grouped.select(
                *labels, "asset_key", coalesce(merged_ranges, "offers").alias("ranges")
            )

        return merge


def _rule_based_links(edges: DataFrame) -> DataFrame:
    """Build links for ``all``, ``last``, ``by_dimension`` and same-shape ``identity`` mappings.

    Between assets of the same shape, ``identity`` maps each dimension independently and ignores shifts and key pairs.
    """
    is_identity = expr(
        "kind = 'identity' AND child_shape = parent_shape AND child_shape != 'unpartitioned'"
    )
    identity_overrides = {"key_pairs": None, "start_shift": 0, "end_shift": 0}
    rule_edges = edges.filter(
        is_identity | col("kind").isin("all", "last", "by_dimension")
    ).withColumns(
        {
            name: when(is_identity, lit(value)).otherwise(col(name))
            for name, value in identity_overrides.items()
        }
    )
    window_exprs = [
        "IF(kind = 'last', final_parent_window, 0) AS from_window",
        "final_parent_window AS to_window",
    ]
    window_exprs += [
        "0 AS first_window",
        "final_window AS last_window",
        f"{_TIMING} AS timing",
    ]
    return (
        with_static_pairs(rule_edges)
        .selectExpr("*", *window_exprs, _STATIC_BLOCKS)
        .select(_LINK_COLUMNS)
    )


def _time_in_matching_window() -> Column:
    """Return a time, in epoch microseconds, inside the child window that matches ``key``, if there is one.

    This is the key's local time for an hourly parent, and the end of the key's local day otherwise.
    """
    zone = col("calendar.zone")
    local_time = expr("CAST(overlay(key PLACING ' ' FROM 11) AS TIMESTAMP_NTZ)")
    day_end = (
        epoch_micros(to_utc(expr("CAST(key AS TIMESTAMP_NTZ) + INTERVAL 1 DAY"), zone))
        - 1
    )
    return when(
        col("parent_calendar.grain") == "hourly", epoch_micros(to_utc(local_time, zone))
    ).otherwise(day_end)


def partition_impact(
    changes: DataFrame, assets: DataFrame, deps: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the changed partitions, at ``distance`` 0, and all partitions downstream of them."""
    lineage = RangeLineage(assets, deps, as_of)
    changed = lineage.grid.locate(
        changes.select(PARTITION), *PARTITION, "cell", any_key_if_whole=True
    )
    seeds = changed.selectExpr(
        "asset_key",
        "cell.static_no",
        "cell.window_no AS first",
        "cell.window_no AS last",
    )
    ranges = spread_out(
        lineage.carry(seeds).selectExpr("asset_key", "inline(ranges)"),
        ["asset_key", "first_static"],
    )
    partitions = lineage.grid.with_dimensions(ranges).withColumn(
        "window_no", explode(sequence("first", "last"))
    )
    key = key_at(col("window_no"), col("first_static"))
    return partitions.select("asset_key", key.alias("partition_key"), "distance")


def downstream_ranges(
    targets: DataFrame,
    assets: DataFrame,
    deps: DataFrame,
    as_of: datetime,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the maximal contiguous ranges of partitions that are in the target ranges or downstream of them.

    Ranges span ``first_key`` through ``last_key`` in the asset's partition order; both are null for an unpartitioned
    asset. A target with reversed or unknown bounds is empty. Each output range has ``n_partitions`` partitions, of
    which ``n_targeted`` are targets. Each ``by`` group is propagated independently.
    """
    lineage = RangeLineage(assets, deps, as_of)
    grid = lineage.grid
    n_static_keys = expr("coalesce(array_size(static_keys), 1)")
    bounds = targets.select(*by, "asset_key", "first_key", "last_key")
    bounds = grid.locate(
        grid.locate(bounds, "asset_key", "first_key", "opening"),
        "asset_key",
        "last_key",
        "closing",
    )
    per_static_key = grid.with_dimensions(bounds).withColumn(
        "static_no", explode(sequence(lit(0), n_static_keys - 1))
    )
    seeds = per_static_key.selectExpr(
        *by,
        "asset_key",
        "static_no",
        "opening.window_no + int(static_no < opening.static_no) AS first",
        "closing.window_no - int(static_no > closing.static_no) AS last",
    )
    runs = udf(consecutive_runs, RUNS_SCHEMA, useArrow=True)("ranges", n_static_keys)
    reached = grid.with_dimensions(lineage.carry(seeds, by, farthest=1)).select(
        *by, "asset_key", inline(runs)
    )
    keys = [
        key_at(floor(col(bound) / n_static_keys), col(bound) % n_static_keys).alias(
            f"{bound}_key"
        )
        for bound in ("first", "last")
    ]
    counts = expr("last - first + 1 AS n_partitions"), col("n_seeds").alias(
        "n_targeted"
    )
    return grid.with_dimensions(reached).select(*by, "asset_key", *keys, *counts)
