"""Compute each asset's data time: how recent its underlying data is, rather than when it was last materialized.

A record is an asset materialization or a source observation. For a time-only asset, a record's data time is the time
through which the asset was complete at that point. An observation stays valid until the source's version changes.
Any other record inherits the data times of the records it actually read, or uses its own timestamp if all of its
parents are sources and it read no records.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    nullif,
    struct,
    when,
)

from tablewise.functions.columns import ColumnOrName, is_true, literal
from tablewise.functions.times import epoch_micros, from_epoch_micros
from tablewise.operators.graph import CycleError
from tablewise.operators.history.assets import MAX_EVENT_ID
from tablewise.operators.history.events import (
    MATERIALIZATION,
    OBSERVATION,
    filter_events,
)
from tablewise.operators.history.tags import DATA_VERSION, tag_columns
from tablewise.operators.joins import (
    broadcast_if_small,
    enrich_join,
    measured_checkpoint,
    coalesce_if_small,
    total_bytes,
    union_all,
    with_known_size,
)
from tablewise.operators.lineage.provenance import input_bound, input_pointers
from tablewise.operators.lineage.selection import declared_edges
from tablewise.operators.ordered_joins import AsOfIndex
from tablewise.operators.partitions.spine import PARTITION, TIME_ONLY, time_windows
from tablewise.operators.running import (
    PREVIOUS_ROW,
    WHOLE_GROUP,
    running_max,
    running_min,
    with_running_aggregates,
)
from tablewise.session import checkpoint, observed_checkpoint, run_concurrently

# An unknown time makes all dependent times unknown, so encode it as the smallest long to propagate it through min().
_UNKNOWN_TIME = -(2**63)
# Number of layers between cycle checks going upstream, and between checkpoints that truncate the plan going downstream.
_LONG_RANGE_THRESHOLD = 24
_RECORD_COLUMNS = ["id", "asset_key", "ts", "role", "is_derived", "request_bytes"]
_REQUEST_BYTES = "IF(role = 'traced', request_bytes, 0)"
_NO_UPPER_BOUND = f"{MAX_EVENT_ID} AS up_to"


def encode_time(time: ColumnOrName) -> Column:
    """Encode a timestamp as epoch microseconds, mapping null to a sentinel that sorts before all other values."""
    return coalesce(epoch_micros(time), lit(_UNKNOWN_TIME))


def decode_time(encoded_time: Column) -> Column:
    """Convert a value from ``encode_time`` back to a timestamp or null."""
    return from_epoch_micros(nullif(encoded_time, lit(_UNKNOWN_TIME)))


class RecordRules:
    """Identifies records among events, assigns their ``role`` and holds the ``edges`` that propagate data times."""

    def __init__(self, assets: DataFrame, deps: DataFrame) -> None:
        self.assets = assets
        self.edges = measured_checkpoint(
            declared_edges(assets, deps).filter("child != parent")
        )
        by_child = self.edges.selectExpr(
            "*", "child AS asset_key", "0L AS id", "0L AS up_to"
        )
        request_bytes = total_bytes(by_child.select("id", "parent", "up_to")).alias(
            "request_bytes"
        )
        is_derived = expr("NOT every(parent_is_source) AS is_derived")
        input_stats = (
            coalesce_if_small(by_child, self.edges)
            .groupBy("asset_key")
            .agg(is_derived, request_bytes)
        )
        role = f"CASE WHEN {TIME_ONLY} THEN 'calendar' WHEN is_source THEN 'observed' ELSE 'traced' END AS role"
        tracked_assets = assets.filter("NOT is_source OR is_observable")
        roles = tracked_assets.selectExpr(
            "asset_key", "is_source", "wipe_timestamp", role
        )
        self._roles = measured_checkpoint(
            roles.join(input_stats, "asset_key", "left").fillna({"is_derived": False})
        )

    def with_parents(self, records: DataFrame) -> DataFrame:
        """Join each traced record to its parents, returning one row per ``parent`` that can have records."""
        traced_records = records.filter("role = 'traced'").withColumn(
            "child", col("asset_key")
        )
        return enrich_join(traced_records, self.edges, ["child"]).filter(
            "parent_has_records"
        )

    def events(self, log: DataFrame) -> DataFrame:
        """Return unwiped materializations and observations of tracked assets. Non-record events have a null role."""
        events = filter_events(log, types=[MATERIALIZATION, OBSERVATION]).select(
            "id", "event_type", "ts", *PARTITION
        )
        unwiped = enrich_join(events, self._roles, ["asset_key"]).filter(
            "wipe_timestamp IS NULL OR ts > wipe_timestamp"
        )
        is_record = (col("event_type") == OBSERVATION) == col("is_source")
        return unwiped.drop("wipe_timestamp").withColumn(
            "role", when(is_record, col("role"))
        )


def _filled_windows(writes: DataFrame, assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the windows of time-only assets, each with the id of its first materialization as ``filled_by``."""
    first_writes = writes.groupBy(*PARTITION).agg(F.min("id").alias("filled_by"))
    return time_windows(assets.filter(TIME_ONLY), as_of).join(
        first_writes, PARTITION, "left"
    )


def complete_through(
    writes: DataFrame, assets: DataFrame, as_of: datetime, **cursors: Column | None
) -> DataFrame:
    """Return the end of each time-only asset's contiguous materialized windows, starting from its first window.

    Each keyword argument names an output column and gives the log cursor to count writes up to, or ``None`` for all.
    """

    def contiguous_end_at(cursor: Column | None) -> Column:
        is_gap = (
            col("filled_by").isNull()
            if cursor is None
            else ~is_true(col("filled_by") <= cursor)
        )
        contiguous_end = coalesce(
            F.min(when(is_gap, col("window_start"))), F.max("window_end")
        )
        return nullif(contiguous_end, F.min("window_start"))

    windows = _filled_windows(writes, assets, as_of).groupBy("asset_key")
    end_times = windows.agg(
        *[contiguous_end_at(cursor).alias(name) for name, cursor in cursors.items()]
    )
    return (
        assets.filter(TIME_ONLY)
        .select("asset_key")
        .join(end_times, "asset_key", "left")
    )


def data_times(
    log: DataFrame,
    event_tags: DataFrame,
    assets: DataFrame,
    deps: DataFrame,
    as_of: datetime,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return each asset's ``data_time``: the earliest data time in its latest record's lineage, or null if unknown.

    Pass ``wanted`` to select a subset of assets. Lineage is traversed upstream from the latest records one layer at a
    time, so inputs are looked up only for reachable records. Times then propagate downstream through the same layers.
    Use a ``ledger`` to get the data time of every record.
    """
    rules, wanted = run_concurrently(
        log.sparkSession,
        partial(RecordRules, assets, deps),
        partial(
            measured_checkpoint,
            (assets if wanted is None else wanted).selectExpr(
                "asset_key", _NO_UPPER_BOUND
            ),
        ),
    )
    events = checkpoint(rules.events(log))
    latest, *layers = _trace_upstream_layers(
        wanted, events.filter("role IS NOT NULL"), event_tags, rules
    )
    reachable = coalesce_if_small(
        union_all([latest, *layers]).select(_RECORD_COLUMNS), latest, *layers
    )
    base_times = _own_encoded_times(
        measured_checkpoint(reachable.distinct()), events, event_tags, assets, as_of
    )
    times = base_times
    for depth, reads in enumerate(reversed(layers), start=1):
        input_times = times.join(broadcast_if_small(reads), "id").selectExpr(
            "reader", "moment", "false"
        )
        earliest = F.min(struct("unless_it_read", "moment"))["moment"]
        times = (
            coalesce_if_small(base_times.union(input_times), base_times, reads)
            .groupBy("id")
            .agg(earliest.alias("moment"))
        )
        if depth % _LONG_RANGE_THRESHOLD == 0:
            times = checkpoint(times)
    asset_times = union_all(
        [
            wanted,
            times.join(broadcast_if_small(latest), "id").select("asset_key", "moment"),
        ]
    )
    data_time = decode_time(F.min("moment")).alias("data_time")
    return (
        coalesce_if_small(asset_times, wanted, base_times, latest)
        .groupBy("asset_key")
        .agg(data_time)
    )


def _trace_upstream_layers(
    wanted: DataFrame, records: DataFrame, event_tags: DataFrame, rules: RecordRules
) -> list[DataFrame]:
    """Return the ``wanted`` assets' latest records, then successive layers of inputs, each row with its ``reader``."""
    pointer_map = map_from_entries(collect_list(struct("parent", "pointer"))).alias(
        "pointers"
    )
    pointers = (
        input_pointers(event_tags).groupBy(col("event_id").alias("id")).agg(pointer_map)
    )
    records_with_pointers = records.select(_RECORD_COLUMNS).join(pointers, "id", "left")
    index = AsOfIndex(records_with_pointers, ["asset_key"], "id")
    requests = wanted
    layers = []
    upper_bound = input_bound(col("id"), expr("pointers[parent]")).alias("up_to")
    while True:
        matches = index.look_up(requests, "up_to")
        layer, sizes = observed_checkpoint(
            matches, own=total_bytes(matches), requests=F.sum(expr(_REQUEST_BYTES))
        )
        layers.append(with_known_size(layer, sizes["own"]))
        if not sizes["requests"]:
            return layers
        if len(layers) % _LONG_RANGE_THRESHOLD == 0:
            if union_all(layers).select("asset_key").distinct().count() < len(layers):
                raise CycleError(
                    "The lineage has a cycle, and its records read each other."
                )
        record_parents = rules.with_parents(
            coalesce_if_small(layer, layer).dropDuplicates(["id", "asset_key", "role"])
        )
        next_requests = record_parents.select(
            col("id").alias("reader"), col("parent").alias("asset_key"), upper_bound
        )
        requests = with_known_size(next_requests, sizes["requests"])


def _own_encoded_times(
    records: DataFrame,
    events: DataFrame,
    event_tags: DataFrame,
    assets: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each record's own encoded time as ``moment``. ``unless_it_read`` marks fallbacks that inputs override."""

    def filter_to_untraced_assets(df: DataFrame) -> DataFrame:
        return enrich_join(df, untraced_keys, ["asset_key"], "left_semi")

    def compute_calendar_times() -> DataFrame:
        writes = filter_to_untraced_assets(
            events.filter(col("event_type") == MATERIALIZATION)
        )
        return calendar_times(
            records.filter("role = 'calendar'"),
            writes,
            filter_to_untraced_assets(assets),
            as_of,
        )

    def compute_observation_times() -> DataFrame:
        times = observation_times(
            with_versions(
                filter_to_untraced_assets(events.filter("role = 'observed'")),
                event_tags,
            )
        )
        return times.withColumn(
            "data_time",
            when(col("is_current"), literal(as_of)).otherwise(col("data_time")),
        )

    untraced = coalesce_if_small(records.filter("role != 'traced'"), records)
    untraced_keys = measured_checkpoint(untraced.select("asset_key").distinct())
    roots = records.filter("role = 'traced' AND NOT is_derived").selectExpr(
        "id", "ts AS data_time", "true AS is_root"
    )
    base_times = union_all(
        [
            *run_concurrently(
                events.sparkSession, compute_calendar_times, compute_observation_times
            ),
            roots,
        ]
    )
    is_fallback = col("is_root").isNotNull().alias("unless_it_read")
    return measured_checkpoint(
        base_times.select("id", encode_time("data_time").alias("moment"), is_fallback)
    )


def calendar_times(
    records: DataFrame, writes: DataFrame, assets: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute ``complete_through`` as of each record by scanning the log in reverse for the earliest missing window."""
    windows = _filled_windows(writes, assets, as_of).select(
        "asset_key",
        coalesce("filled_by", lit(MAX_EVENT_ID)).alias("id"),
        "window_start",
        "window_end",
    )
    with_bounds = with_running_aggregates(
        checkpoint(union_all([windows, records.select("asset_key", "id")])),
        by=["asset_key"],
        order=[-col("id"), "window_start"],
        first_gap=running_min("window_start"),
        opening=running_min("window_start", WHOLE_GROUP),
        closing=running_max("window_end", WHOLE_GROUP),
    )
    return with_bounds.filter("window_start IS NULL").selectExpr(
        "id", "asset_key", "nullif(coalesce(first_gap, closing), opening) AS data_time"
    )


def with_versions(events: DataFrame, event_tags: DataFrame) -> DataFrame:
    """Add the data ``version`` to each record of an observed source."""
    versions = tag_columns(
        event_tags, "event_id", {"version": DATA_VERSION}
    ).withColumnRenamed("event_id", "id")
    is_observed = col("role").eqNullSafe("observed")
    return union_all(
        [
            events.filter(is_observed).join(versions, "id", "left"),
            events.filter(~is_observed),
        ]
    )


def observation_times(observations: DataFrame) -> DataFrame:
    """Return when each observed version was superseded as ``data_time``, and whether it still ``is_current``."""
    history = checkpoint(observations.select("asset_key", "id", "ts", "version"))
    newest_first = [-col("id")]
    versioned = expr("IF(version IS NULL, NULL, struct(id, ts, version))")
    with_next = checkpoint(
        with_running_aggregates(
            history,
            ["asset_key"],
            newest_first,
            following=running_min(versioned, PREVIOUS_ROW),
        )
    )
    next_change = running_min(expr("IF(following.version != version, following, NULL)"))
    return with_running_aggregates(
        with_next, ["asset_key"], newest_first, change=next_change
    ).selectExpr(
        "id",
        "asset_key",
        "version IS NOT NULL AND change IS NULL AS is_current",
        "IF(version IS NULL, NULL, change.ts) AS data_time",
    )
