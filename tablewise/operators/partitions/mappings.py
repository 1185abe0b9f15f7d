"""Partition mappings from each child partition to the parent partitions it reads.

An edge's ``mapping_kind`` is ``all``, ``last``, ``specific`` (the ``parent_keys``) or ``identity`` (the same key).
If no kind is set, partitions are matched by dimension. The parent's time window must overlap the child's after the
child's is shifted by ``start_shift`` and ``end_shift``. Static keys are matched by ``key_pairs`` if given, otherwise
by equality. A dimension present on only one side does not restrict the match.

Each read is a block: a range of parent windows crossed with a range of parent static keys. Window ranges are found by
binary search, once per distinct calendar pair. This avoids a range join, and avoids any work per partition pair unless
the pairs themselves are requested.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from tablewise.functions.columns import search_sorted_right, array_indices_of
from tablewise.operators.joins import enrich_join, measured_checkpoint, never_broadcast
from tablewise.operators.layout import spread_out
from tablewise.operators.partitions.asset_calendars import (
    CALENDAR_EXPR,
    window_keys,
    with_ticks,
)
from tablewise.operators.partitions.spine import calendar_windows, build_partition_key
from tablewise.session import run_concurrently

EDGE_COLUMNS = ["child", "parent"]
# The inclusive bounds of a block, as indices into the parent's windows and static keys.
BLOCK_COLUMNS = ["first_window", "last_window", "first_static", "last_static"]

_READ_COLUMNS = [
    *EDGE_COLUMNS,
    "kind",
    "child_key",
    "window_no",
    "static_no",
    *BLOCK_COLUMNS,
]
_PAIR_COLUMNS = [*EDGE_COLUMNS, "child_key", "parent_key", "kind"]
_SHAPE = """CASE WHEN grain IS NULL THEN IF(static_keys IS NULL, 'unpartitioned', 'static')
    ELSE IF(static_keys IS NULL, 'time', 'two_dimensional') END"""
_STATIC_PAIRS = """coalesce(
    array_distinct(filter(key_pairs, pair -> pair.parent_key IS NOT NULL AND pair.child_key IS NOT NULL)),
    transform(array_intersect(static_keys, parent_static_keys), key -> struct(key AS parent_key, key AS child_key))
)"""
# The range of parent static keys read by each child static key, or a single range if the child has no static keys.
_STATIC_RANGES = """filter(
    IF(
        kind = 'by_dimension' AND static_keys IS NOT NULL AND parent_static_keys IS NOT NULL,
        transform(_pairs, pair -> struct(
            pair.child_key AS static_key, pair.child_no AS static_no, pair.parent_no AS last_static, true AS only_last
        )),
        transform(coalesce(static_keys, array(NULL)), (key, position) -> struct(
            key AS static_key,
            position AS static_no,
            coalesce(array_size(parent_static_keys), 1) - 1 AS last_static,
            kind = 'last' AS only_last
        ))
    ),
    range -> range.static_no >= 0 AND range.last_static >= 0
)"""


def enrich_edges(assets: DataFrame, deps: DataFrame) -> DataFrame:
    """Return the edges between declared assets, with the calendars and static keys of both child and parent.

    Callers can filter on ``kind`` and on ``child_shape`` and ``parent_shape``. Each shape is ``unpartitioned``,
    ``time``, ``static`` or ``two_dimensional``. An edge without a mapping defaults to the kind ``by_dimension``, or
    ``all`` if exactly one side is unpartitioned.
    """
    partition_defs = assets.selectExpr(
        "asset_key", _SHAPE, CALENDAR_EXPR, "array_distinct(static_keys)"
    )
    edges = deps.join(
        partition_defs.toDF("child", "child_shape", "calendar", "static_keys"), "child"
    ).join(
        partition_defs.toDF(
            "parent", "parent_shape", "parent_calendar", "parent_static_keys"
        ),
        "parent",
    )
    default_kind = "IF((child_shape = 'unpartitioned') != (parent_shape = 'unpartitioned'), 'all', 'by_dimension')"
    with_kind = edges.withColumn(
        "kind", coalesce("mapping_kind", expr(default_kind))
    ).drop("mapping_kind")
    return with_kind.fillna({"start_shift": 0, "end_shift": 0})


def split_by_zone(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges whose child and parent share a time zone, and a report of mismatched edges with both zones."""
    same_zone = expr("calendar.zone = parent_calendar.zone")
    zone_cols = ["calendar.zone AS child_zone", "parent_calendar.zone AS parent_zone"]
    return edges.filter(same_zone), edges.filter(~same_zone).selectExpr(
        *EDGE_COLUMNS, *zone_cols
    )


def static_key_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct static key pairs of each edge. A pair ``is_valid`` if both keys exist in their assets."""
    pairs = with_static_pairs(edges).select(*EDGE_COLUMNS, inline("_pairs"))
    is_valid = "child_no IS NOT NULL AND parent_no IS NOT NULL AS is_valid"
    return pairs.selectExpr(*EDGE_COLUMNS, "child_key", "parent_key", is_valid)


def rule_based_reads(edges: DataFrame, as_of: datetime) -> DataFrame:
    """Return each existing child partition (``window_no``, ``static_no``) with every parent block it reads.

    Blocks are described by ``BLOCK_COLUMNS``. This covers the mapping kinds without explicit keys: ``all``, ``last``
    and ``by_dimension``.
    """
    return (
        _reads_by_rule(edges, as_of)
        .filter("first_window <= last_window")
        .select(_READ_COLUMNS)
    )


def key_based_reads(edges: DataFrame, spine: DataFrame) -> DataFrame:
    """Like ``rule_based_reads``, for ``specific`` and ``identity``. ``spine`` holds the child and parent partitions."""
    return _reads_by_key(edges, spine).select(_READ_COLUMNS)


def partition_pairs(edges: DataFrame, spine: DataFrame, as_of: datetime) -> DataFrame:
    """Return a row per edge, existing ``child_key`` and existing ``parent_key`` it reads, with the edge's ``kind``."""
    return rule_based_partition_pairs(edges, as_of).union(
        _reads_by_key(edges, spine).select(_PAIR_COLUMNS)
    )


def rule_based_partition_pairs(edges: DataFrame, as_of: datetime) -> DataFrame:
    """Return ``partition_pairs`` for only the mapping kinds covered by ``rule_based_reads``."""
    return (
        _with_parent_keys(edges, as_of)
        .withColumn("_time_key", explode("_time_keys"))
        .withColumn("_static_key", explode_outer("_static_keys"))
        .withColumn("parent_key", build_partition_key("_time_key", "_static_key"))
        .select(_PAIR_COLUMNS)
    )


def window_overlaps(edges: DataFrame, as_of: datetime) -> DataFrame:
    """Pair each ``child_key`` with every overlapping ``parent_key``, or null, for edges between time-only assets.

    ``covered`` is true if the parent's existing windows cover the full time range the child partition requires.
    """
    reads = _with_parent_keys(edges, as_of)
    return reads.select(
        *EDGE_COLUMNS,
        "child_key",
        explode_outer("_time_keys").alias("parent_key"),
        "covered"
    )


def with_static_pairs(edges: DataFrame) -> DataFrame:
    """Add ``_pairs``: each distinct ``child_key`` and ``parent_key`` pair, with indices into the static key lists."""
    pairs = arrays_zip(
        col("_listed.child_key").alias("child_key"),
        col("_listed.parent_key").alias("parent_key"),
        array_indices_of("static_keys", "_listed.child_key").alias("child_no"),
        array_indices_of("parent_static_keys", "_listed.parent_key").alias("parent_no"),
    )
    return (
        edges.withColumn("_listed", expr(_STATIC_PAIRS))
        .withColumn("_pairs", pairs)
        .drop("_listed")
    )


def _with_parent_keys(edges: DataFrame, as_of: datetime) -> DataFrame:
    """Return rule-based reads with each block's ``_time_keys`` and ``_static_keys``, repartitioned across all tasks."""
    reads, calendars = run_concurrently(
        edges.sparkSession,
        lambda: _reads_by_rule(edges, as_of),
        lambda: calendar_windows(
            edges.selectExpr("parent_calendar AS calendar"), as_of
        ),
    )
    static_keys = "slice(parent_static_keys, first_static + 1, last_static - first_static + 1) AS _static_keys"
    reads = reads.selectExpr(
        *_READ_COLUMNS, "covered", static_keys, "parent_calendar AS calendar"
    )
    joined = enrich_join(
        spread_out(reads, [*EDGE_COLUMNS, "child_key"]),
        calendars.drop("starts", "ends"),
        ["calendar"],
    )
    time_keys = "slice(time_keys, first_window + 1, greatest(last_window - first_window + 1, 0))"
    return joined.withColumn("_time_keys", expr(time_keys))


def _reads_by_rule(edges: DataFrame, as_of: datetime) -> DataFrame:
    """Compute reads for the mapping kinds derived from calendars. The window range is empty if nothing overlaps."""
    rule_edges = edges.filter("kind IN ('all', 'last', 'by_dimension')").withColumn(
        "_timing",
        struct("kind", "calendar", "parent_calendar", "start_shift", "end_shift"),
    )
    time_mappings = spread_out(rule_edges.select("_timing").distinct(), ["_timing"])
    window_ranges = measured_checkpoint(_window_ranges(time_mappings, as_of))
    with_static_ranges = with_static_pairs(
        spread_out(rule_edges, EDGE_COLUMNS)
    ).withColumn("_statics", expr(_STATIC_RANGES))
    joined = enrich_join(with_static_ranges, window_ranges, ["_timing"])
    return (
        joined.select("*", inline("_windows"))
        .select("*", inline("_statics"))
        .withColumn("first_static", expr("IF(only_last, last_static, 0)"))
        .withColumn("child_key", build_partition_key("time_key", "static_key"))
    )


def _window_ranges(time_mappings: DataFrame, as_of: datetime) -> DataFrame:
    """Return a ``_windows`` array per ``_timing``, pairing each child window with its range of parent windows."""
    parents = with_ticks(
        time_mappings.select("_timing", "_timing.*"), "parent_calendar", as_of
    ).selectExpr(
        "_timing",
        "_timing.*",
        "slice(ticks, first_tick + 1, n_windows + 1) AS bounds",
        "n_windows - 1 AS final",
    )
    bounds = col("bounds")
    max_window_no = col("final")
    by_overlap = expr(
        "kind = 'by_dimension' AND ticks IS NOT NULL AND bounds IS NOT NULL"
    )

    def build_window_range(time_key: Column, window_no: Column) -> Column:
        start = get("ticks", expr("first_tick + start_shift") + window_no)
        end = get("ticks", expr("first_tick + 1 + end_shift") + window_no)
        first_overlap = search_sorted_right(bounds, start) - 1
        inclusive_end = end - expr("INTERVAL 1 MICROSECOND")
        last_overlap = when(
            start < end, search_sorted_right(bounds, inclusive_end) - 1
        ).otherwise(-1)
        first_window = when(by_overlap, first_overlap).when(
            col("kind") == "last", max_window_no
        )
        return struct(
            time_key.alias("time_key"),
            window_no.alias("window_no"),
            greatest(first_window, lit(0)).alias("first_window"),
            least(when(by_overlap, last_overlap), max_window_no).alias("last_window"),
            (
                by_overlap
                & (get(bounds, 0) <= start)
                & (end <= get(bounds, max_window_no + 1))
            ).alias("covered"),
        )

    children = with_ticks(
        parents,
        "calendar",
        as_of,
        margin=expr("greatest(abs(start_shift), abs(end_shift))"),
    )
    return children.select(
        "_timing",
        transform(window_keys("calendar"), build_window_range).alias("_windows"),
    )


def _reads_by_key(edges: DataFrame, spine: DataFrame) -> DataFrame:
    """Compute reads for the mapping kinds that reference individual parent keys, by looking them up in the spine."""
    children = spine.selectExpr(
        "asset_key AS child", "partition_key AS child_key", "window_no", "static_no"
    )
    parents = spine.select(
        "asset_key", "partition_key", "window_no", "window_no", "static_no", "static_no"
    )
    parent_keys = expr(
        "IF(kind = 'specific', array_distinct(parent_keys), array(child_key))"
    )
    return (
        edges.filter("kind IN ('specific', 'identity')")
        .join(never_broadcast(children), "child")
        .withColumn("parent_key", explode(parent_keys))
        .join(
            never_broadcast(parents.toDF("parent", "parent_key", *BLOCK_COLUMNS)),
            ["parent", "parent_key"],
        )
    )
