"""A persistent ledger of the root assets that contributed to each materialization, and their data times.

Times are computed as in ``data_time``, but tracked per root asset. Updates are incremental: each reads only the events
after the ledger's position and appends to four tables: ``events`` (relevant events), ``reads`` (each record's inputs),
``times`` (its data times) and ``retraced`` (recomputed records, whose older rows are superseded). All four tables and
the new position are committed atomically as one release, so an interrupted update has no effect.

New events invalidate an existing record only if it depends on an observed version that they supersede, or on a pointer
beyond the previous position. A later ``as_of`` invalidates it only if it depends on a write whose window did not exist
yet; a version that is still valid is stored as an ``is_current`` flag rather than a timestamp.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, when, xxhash64

from tablewise.functions.columns import literal, within
from tablewise.operators.graph import shortest_path_costs
from tablewise.operators.history.events import MATERIALIZATION
from tablewise.operators.joins import (
    enrich_join,
    has_rows,
    measured_checkpoint,
    union_all,
)
from tablewise.operators.lineage.data_time import (
    RecordRules,
    encode_time,
    calendar_times,
    decode_time,
    observation_times,
    with_versions,
)
from tablewise.operators.lineage.provenance import input_bound, input_pointers
from tablewise.operators.lineage.selection import downstream_of
from tablewise.operators.ordered_joins import asof_join
from tablewise.operators.partitions.asset_calendars import CALENDAR_EXPR
from tablewise.operators.partitions.spine import PARTITION, TIME_ONLY, time_windows
from tablewise.session import checkpoint, run_concurrently
from tablewise.sources.outputs import OutputFolder

_TABLE_SCHEMAS = {
    "events": """id long, event_type string, ts timestamp_ntz, asset_key string, partition_key string, role string,
        is_source boolean, is_derived boolean, version string""",
    "reads": "id long, parent string, up_to long, input_id long, update_no long",
    "times": """id long, asset_key string, is_source boolean, root_asset string, is_current boolean, moment long,
        update_no long""",
    "retraced": "id long, update_no long",
}
_ORIGIN_COLUMNS = ["root_asset", "is_current"]


class RootDataLedger:
    """A ledger stored in ``folder``, or by default in a new directory under the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self._spark = spark
        self._folder = OutputFolder(spark, folder)

    def position(self) -> int | None:
        """Return the highest event id processed so far."""
        return self._folder.releases.record()["notes"].get("position")

    def read(self) -> DataFrame:
        """Return the earliest ``data_time`` per ``event_id``, ``root_asset`` and ``asset_key``; null if any is null."""
        release_info = self._folder.releases.record()
        encoded_as_of = encode_time(
            literal(datetime.fromisoformat(release_info["notes"]["as_of"]))
        )
        earliest = F.min(
            when(col("is_current"), encoded_as_of).otherwise(col("moment"))
        )
        writes = (
            self._state(release_info["release_no"])
            .times.filter("NOT is_source")
            .withColumnRenamed("id", "event_id")
        )
        return writes.groupBy("event_id", "root_asset", "asset_key").agg(
            decode_time(earliest).alias("data_time")
        )

    def update(
        self,
        log: DataFrame,
        event_tags: DataFrame,
        assets: DataFrame,
        deps: DataFrame,
        as_of: datetime,
    ) -> None:
        """Process the events after the current position. Their tags must be present in ``event_tags``.

        This is a no-op if nothing changed. The full log is reprocessed only if the assets, their wipes or their lineage
        changed, or ``as_of`` moved backwards.
        """
        release_info = self._folder.releases.record()
        fingerprint = _fingerprint(assets, deps)
        notes = release_info["notes"]
        is_incremental = (
            notes.get("definitions") == fingerprint
            and datetime.fromisoformat(notes["as_of"]) <= as_of
        )
        cursor, previous_as_of = (
            (notes["position"], datetime.fromisoformat(notes["as_of"]))
            if is_incremental
            else (None, as_of)
        )
        new_events = log.filter(within(col("id"), cursor, strict=True))
        position = new_events.agg(coalesce(F.max("id"), lit(cursor))).first()[0]
        if is_incremental and (position, as_of) == (cursor, previous_as_of):
            return

        previous_state = self._state(
            release_info["release_no"] if is_incremental else 0
        )
        rules = RecordRules(assets, deps)
        with self._folder.release() as release:
            delta, origins = run_concurrently(
                self._spark,
                lambda: _LedgerUpdate(
                    previous_state,
                    rules,
                    new_events,
                    event_tags,
                    cursor,
                    (previous_as_of, as_of),
                ),
                lambda: (
                    self._folder.read("origins")
                    if is_incremental
                    else release.write(_find_root_assets(rules), "origins")
                ),
            )

            def write_table(name: str, rows: DataFrame) -> None:
                versioned = rows.withColumn(
                    "update_no", lit(release_info["release_no"] + 1)
                )
                release.write(
                    versioned.to(self._nothing(name).schema),
                    name,
                    append=is_incremental,
                )

            table_updates = (
                delta.events,
                delta.reads,
                delta.times(origins),
                delta.retraced,
            )
            run_concurrently(
                self._spark,
                *[
                    partial(write_table, *table)
                    for table in zip(_TABLE_SCHEMAS, table_updates)
                ],
            )
            release.notes |= {
                "position": position,
                "as_of": as_of.isoformat(),
                "definitions": fingerprint,
            }

    def _nothing(self, name: str) -> DataFrame:
        return self._spark.createDataFrame([], _TABLE_SCHEMAS[name]).limit(0)

    def _state(self, release_no: int) -> "_State":
        tables = {
            name: (
                self._folder.read(name, release_no)
                if release_no
                else self._nothing(name)
            )
            for name in _TABLE_SCHEMAS
        }
        last_traced = measured_checkpoint(
            tables["retraced"]
            .groupBy("id")
            .agg(F.max("update_no").alias("last_traced"))
        )

        def get_current_rows(name: str) -> DataFrame:
            joined = enrich_join(tables[name], last_traced, ["id"], "left")
            return joined.filter("last_traced IS NULL OR update_no = last_traced").drop(
                "update_no", "last_traced"
            )

        return _State(
            tables["events"], get_current_rows("reads"), get_current_rows("times")
        )


@dataclass(frozen=True)
class _State:
    events: DataFrame
    reads: DataFrame
    times: DataFrame


class _LedgerUpdate:
    """The changes in one update: new ``events``, existing records to recompute (``retraced``) and ``reads`` for both.

    Stored tables are only filtered by keys derived from the new data, so a small update does not shuffle them.
    """

    def __init__(
        self,
        previous_state: _State,
        rules: RecordRules,
        new_events: DataFrame,
        event_tags: DataFrame,
        cursor: int | None,
        period: tuple[datetime, datetime],
    ) -> None:
        self._old, self._rules, (self._was_as_of, self._as_of) = (
            previous_state,
            rules,
            period,
        )
        tags = event_tags.filter(within(col("event_id"), cursor, strict=True))
        self.events = checkpoint(
            with_versions(rules.events(new_events).drop("request_bytes"), tags)
        )
        records = self.events.filter("role IS NOT NULL")

        first_new_ids = records.groupBy(col("asset_key").alias("parent")).agg(
            F.min("id").alias("first_new")
        )
        forward_reads = enrich_join(
            previous_state.reads.filter(col("up_to") > cursor),
            measured_checkpoint(first_new_ids),
            ["parent"],
        )
        stale_reads = measured_checkpoint(
            forward_reads.filter("up_to >= first_new").select("id", "parent", "up_to")
        )
        record_parents = rules.with_parents(records).select("id", "parent")
        with_pointers = record_parents.join(
            input_pointers(tags).withColumnRenamed("event_id", "id"),
            ["id", "parent"],
            "left",
        )
        requests = with_pointers.select(
            "id", "parent", input_bound(col("id"), col("pointer")).alias("up_to")
        )
        resolved_reads, self.retraced = run_concurrently(
            new_events.sparkSession,
            lambda: checkpoint(
                self._with_inputs(checkpoint(requests.union(stale_reads)))
            ),
            lambda: measured_checkpoint(self._outdated(stale_reads)),
        )
        unchanged_reads = enrich_join(
            self._of_retraced(previous_state.reads),
            stale_reads,
            ["id", "parent"],
            "left_anti",
        )
        self.reads = checkpoint(resolved_reads.unionByName(unchanged_reads))
        self._scope = measured_checkpoint(
            records.unionByName(self._of_retraced(previous_state.events))
        )

    def times(self, origins: DataFrame) -> DataFrame:
        """Compute data times for new and retraced records, reusing the stored times of their other inputs."""
        links = self.reads.filter("input_id IS NOT NULL").selectExpr(
            "input_id AS source", "id AS target", "0 AS cost"
        )
        root_exprs = "id", "asset_key AS root_asset"

        def compute_calendar_times() -> DataFrame:
            records = self._scope.filter("role = 'calendar'")
            asset_keys = measured_checkpoint(records.select("asset_key").distinct())
            stored_events = enrich_join(
                self._old.events, asset_keys, ["asset_key"], "left_semi"
            )
            writes = stored_events.unionByName(self.events).filter(
                col("event_type") == MATERIALIZATION
            )
            assets = enrich_join(
                self._rules.assets, asset_keys, ["asset_key"], "left_semi"
            )
            return enrich_join(
                checkpoint(calendar_times(records, writes, assets, self._as_of)),
                origins,
                ["asset_key"],
            )

        def compute_observation_times() -> DataFrame:
            return observation_times(
                self._scope.filter("role = 'observed'")
            ).selectExpr(*root_exprs, "is_current", "data_time")

        def load_stored_times() -> DataFrame:
            input_ids = enrich_join(
                links.selectExpr("source AS id").distinct(),
                self._scope,
                ["id"],
                "left_anti",
            )
            return enrich_join(
                self._old.times, measured_checkpoint(input_ids), ["id"], "left_semi"
            )

        *direct_times, stored_times = run_concurrently(
            links.sparkSession,
            compute_calendar_times,
            compute_observation_times,
            load_stored_times,
        )
        roots = self._scope.filter("role = 'traced' AND NOT is_derived").selectExpr(
            *root_exprs, "ts AS data_time"
        )
        base_times = union_all(
            [
                *direct_times,
                roots.join(links.selectExpr("target AS id"), "id", "left_anti"),
            ]
        )
        seeds = union_all(
            [base_times.withColumn("moment", encode_time("data_time")), stored_times]
        ).fillna({"is_current": False})
        propagated = shortest_path_costs(
            checkpoint(
                seeds.selectExpr("id AS node", *_ORIGIN_COLUMNS, "moment AS cost")
            ),
            links,
            _ORIGIN_COLUMNS,
        )
        return propagated.selectExpr(
            "node AS id", *_ORIGIN_COLUMNS, "cost AS moment"
        ).join(self._scope, "id")

    def _of_retraced(self, rows: DataFrame) -> DataFrame:
        return enrich_join(rows, self.retraced, ["id"], "left_semi")

    def _with_inputs(self, requests: DataFrame) -> DataFrame:
        """Resolve each request's ``input_id`` with an as-of join.

        Each parent's stored records are pruned to the latest one at or below its lowest ``up_to``, plus all later ones.
        """
        min_bounds = measured_checkpoint(
            requests.groupBy("parent").agg(F.min("up_to").alias("floor"))
        )
        stored_records, new_records = (
            events.filter("role IS NOT NULL").selectExpr(
                "asset_key AS parent", "id AS input_id"
            )
            for events in (self._old.events, self.events)
        )
        id_above_bound = expr("IF(input_id > floor, input_id, NULL)")
        candidates = (
            enrich_join(stored_records, min_bounds, ["parent"])
            .groupBy("parent", id_above_bound)
            .agg(F.max("input_id"))
        )
        return asof_join(
            requests,
            new_records.union(candidates.select("parent", candidates[-1])),
            ["parent"],
            "up_to",
            "input_id",
        )

    def _outdated(self, stale_reads: DataFrame) -> DataFrame:
        changed = measured_checkpoint(
            stale_reads.select("id").union(self._with_new_windows())
        )
        if has_rows(changed):
            links = self._old.reads.selectExpr(
                "input_id AS source", "id AS target", "0 AS cost"
            )
            changed = shortest_path_costs(
                changed.selectExpr("id AS node", "0 AS cost"), links
            ).select("node")
        return self._on_ended_versions().union(changed).distinct()

    def _on_ended_versions(self) -> DataFrame:
        """Return the ids of records that depend on a newly superseded source version.

        The ledger already flags every record that depends on a current version, so no graph traversal is needed.
        """
        stored_events, new_events = (
            events.filter("version IS NOT NULL")
            for events in (self._old.events, self.events)
        )
        current_versions = stored_events.groupBy("asset_key").agg(
            max_by("version", "id").alias("current")
        )
        superseded = (
            new_events.select("asset_key", "version")
            .distinct()
            .join(current_versions, "asset_key")
            .filter("version != current")
        )
        sources = measured_checkpoint(
            superseded.selectExpr("asset_key AS root_asset").distinct()
        )
        return enrich_join(
            self._old.times.filter("is_current"), sources, ["root_asset"], "left_semi"
        ).select("id")

    def _with_new_windows(self) -> DataFrame:
        """Return each time-only asset's record ids at or after its first write to a window added by the new ``as_of``."""
        records = self._old.events.filter("role = 'calendar'")
        if self._was_as_of == self._as_of:
            return records.select("id").limit(0)
        previous_windows, current_windows = (
            time_windows(self._rules.assets.filter(TIME_ONLY), as_of)
            for as_of in (self._was_as_of, self._as_of)
        )
        new_windows = measured_checkpoint(
            current_windows.join(previous_windows, PARTITION, "left_anti").select(
                PARTITION
            )
        )
        early_writes = enrich_join(
            self._old.events.filter(col("event_type") == MATERIALIZATION),
            new_windows,
            PARTITION,
        )
        first_early_ids = measured_checkpoint(
            early_writes.groupBy("asset_key").agg(F.min("id").alias("first_early"))
        )
        return (
            enrich_join(records, first_early_ids, ["asset_key"])
            .filter("id >= first_early")
            .select("id")
        )


def _find_root_assets(rules: RecordRules) -> DataFrame:
    """Map each time-only asset to its most upstream non-source ancestors, or to itself if it has none."""
    links = rules.edges.selectExpr(
        "parent AS source", "child AS target", "0 AS cost", "parent_is_source"
    )
    derived_assets = (
        links.filter("NOT parent_is_source")
        .selectExpr("target AS asset_key")
        .distinct()
    )
    non_roots = downstream_of(derived_assets, links.filter("parent_is_source"))
    roots = rules.assets.filter("NOT is_source").join(
        non_roots, "asset_key", "left_anti"
    )
    seeds = checkpoint(
        roots.selectExpr("asset_key AS node", "asset_key AS root", "0 AS cost")
    )
    reachable = shortest_path_costs(seeds, links, ["root"]).withColumnRenamed(
        "node", "asset_key"
    )
    time_only_assets = rules.assets.filter(TIME_ONLY).join(
        reachable, "asset_key", "left"
    )
    return time_only_assets.selectExpr(
        "asset_key", "coalesce(root, asset_key) AS root_asset"
    )


def _fingerprint(assets: DataFrame, deps: DataFrame) -> str:
    """Compute an order-independent checksum of the asset definitions and dependencies that affect the ledger."""
    definition_columns = f"asset_key, is_source, is_observable, {CALENDAR_EXPR}, static_keys IS NULL, string(wipe_timestamp)"
    json_rows = assets.selectExpr(f"to_json(struct({definition_columns})) AS text")
    json_rows = json_rows.union(deps.selectExpr("to_json(struct(child, parent))"))
    return str(json_rows.agg(F.sum(xxhash64("text").cast("decimal(38)"))).first()[0])
