"""An incrementally loaded event log store that supports lookups by run or asset without a full scan.

The log is stored in two tables: all events clustered by run, and a copy of the asset events clustered by asset. Both
are partitioned by load, so a new load leaves earlier files untouched, and deleting a run rewrites only its own loads.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tablewise.operators.history.events import filter_events
from tablewise.operators.joins import measured_checkpoint
from tablewise.session import run_concurrently
from tablewise.sources.clustering import Clustering, equals_any, look_up
from tablewise.sources.tables import (
    create_table,
    delete_by_cluster_key,
    delete_matching,
    overwrite_partitions,
    read_table,
)

# Secondary sort columns for each clustering key. Asset lookups usually filter by event type.
_SORT_COLUMNS_BY_KEY = {"run_id": ["id"], "asset_key": ["event_type", "id"]}


@dataclass(frozen=True)
class EventStore:
    """An event store in a single catalog schema. ``buckets`` applies only when the tables are first created."""

    spark: SparkSession
    schema: str
    buckets: int = 16

    def add(self, events: DataFrame, load_no: int) -> None:
        """Write a load with all its columns. Retries are idempotent: the same ``load_no`` overwrites its partition."""

        def write_table(key: str, df: DataFrame) -> None:
            clustering = Clustering(key, self.buckets, _SORT_COLUMNS_BY_KEY[key])
            create_table(
                self.spark, self._table(key), df.schema, ["load_no"], clustering
            )
            overwrite_partitions(df, self._table(key))

        load_df = events.withColumn("load_no", lit(load_no).cast("bigint"))
        asset_events = load_df.filter("asset_key IS NOT NULL")
        run_concurrently(
            self.spark,
            partial(write_table, "run_id", load_df),
            partial(write_table, "asset_key", asset_events),
        )

    def delete_runs(self, runs: DataFrame) -> None:
        """Delete the events of every ``run_id`` in ``runs``, rewriting only the load partitions that contain them.

        Affected loads are looked up in the run table, so it is updated last. A retry after a failure can then still
        find every remaining event.
        """
        runs_to_delete = measured_checkpoint(runs.select("run_id").dropna().distinct())
        matched_events = look_up(
            runs_to_delete, read_table(self.spark, self._table("run_id")), "run_id"
        )
        # Safe to collect: one row per table partition, no more than the catalog already holds.
        loads = dict(
            matched_events.groupBy("load_no").agg(count("asset_key")).collect()
        )
        if asset_loads := [
            load_no for load_no, n_asset_events in loads.items() if n_asset_events
        ]:
            delete_matching(
                runs_to_delete,
                self._table("asset_key"),
                within=col("load_no").isin(asset_loads),
            )
        if loads:
            delete_by_cluster_key(
                runs_to_delete,
                self._table("run_id"),
                within=col("load_no").isin(list(loads)),
            )

    def events(self) -> DataFrame:
        """Return the full event log."""
        return self._read("run_id")

    def of_runs(self, run_ids: Sequence[str] | DataFrame, **filters: Any) -> DataFrame:
        """Return the events of the given runs that match ``filters`` (see ``filter_events``).

        ``run_ids`` is a sequence of IDs or a DataFrame with a ``run_id`` column.
        """
        return self._fetch("run_id", run_ids, filters)

    def of_assets(
        self, asset_keys: Sequence[str] | DataFrame, **filters: Any
    ) -> DataFrame:
        """Like ``of_runs``, but by ``asset_key``. Wiped events are included; use ``apply_wipes`` to exclude them."""
        return self._fetch("asset_key", asset_keys, filters)

    def _fetch(
        self, key: str, wanted: Sequence[str] | DataFrame, filters: dict[str, Any]
    ) -> DataFrame:
        filtered_events = filter_events(self._read(key), **filters)
        if isinstance(wanted, DataFrame):
            return look_up(wanted.select(key).distinct(), filtered_events, key).select(
                filtered_events.columns
            )
        return filtered_events.filter(equals_any(key, wanted))

    def _read(self, key: str) -> DataFrame:
        return read_table(self.spark, self._table(key)).drop("load_no")

    def _table(self, key: str) -> str:
        return f"{self.schema}.events_by_{key}"
