"""Streaming jobs that consume the event log and sensor ticks."""

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, posexplode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tablewise.operators.history.assets import latest_per_partition
from tablewise.operators.history.events import (
    MATERIALIZATION,
    asset_events,
    error_class,
)
from tablewise.operators.history.runs import EVENT_TYPE_TO_STATUS
from tablewise.operators.partitions.spine import PARTITION
from tablewise.operators.ranking import latest_per_key
from tablewise.session import overridden
from tablewise.sources.clustering import look_up
from tablewise.streaming.io import Destination, as_interval

NUM_STATE_STORES = 8

_RUN_KEY = ["instigator", "run_key"]
# Use RocksDB because keys that never expire would outgrow Spark's default on-heap state store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def track_latest_materializations(
    event_log: DataFrame, assets: DataFrame, destination: Destination
) -> StreamingQuery:
    """Track the latest materialization per asset and partition key. Late events with a lower ID have no effect."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_per_partition(
            asset_events(batch_df, assets, MATERIALIZATION)
        ).drop("n_events")
        destination.merge(latest_df, batch_id, latest_materializations)

    return destination.for_each_batch(event_log, process_batch)


def latest_materializations(stored: DataFrame) -> DataFrame:
    """Return the latest row per asset partition from the table written by ``track_latest_materializations``."""
    return latest_per_key(stored.drop("batch_no"), PARTITION, ["event_id"])


def emit_run_status_alerts(
    event_log: DataFrame, runs: DataFrame, status: str, destination: Destination
) -> StreamingQuery:
    """Append an alert for each event that moves a known run to ``status``, enriched with the run's job and partition.

    Each batch looks up only the runs it references. For a table written by ``store_runs``, this reads only a few pages
    regardless of table size.
    """
    event_types = [
        event_type
        for event_type, run_status in EVENT_TYPE_TO_STATUS.items()
        if run_status == status
    ]
    if not event_types:
        raise ValueError(
            f"No event reports the status {status!r}; use one of {sorted(EVENT_TYPE_TO_STATUS.values())}."
        )
    events = event_log.where(col("event_type").isin(event_types)).select(
        col("id").alias("event_id"),
        "run_id",
        col("ts").alias("reached_at"),
        error_class().alias("error_class"),
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = look_up(
            batch_df, runs.select("run_id", "job_name", "partition_key"), "run_id"
        )
        columns = [
            "event_id",
            "run_id",
            "job_name",
            "partition_key",
            "reached_at",
            "error_class",
        ]
        destination.add(enriched_df.select(columns), batch_id)

    return destination.for_each_batch(events, write_alerts)


def _extract_run_requests(ticks: DataFrame) -> DataFrame:
    exploded_df = ticks.select(
        col("id").alias("tick_id"), "instigator", posexplode("run_requests")
    )
    return exploded_df.where("col IS NOT NULL").select(
        "tick_id", "pos", "instigator", "col.run_key", "col.job_name"
    )


def accept_run_requests(
    ticks: DataFrame,
    destination: Destination,
    remember: timedelta | None = None,
    state_stores: int = NUM_STATE_STORES,
) -> StreamingQuery:
    """Deduplicate run requests by sensor and run key, appending the first by tick and position.

    Requests without a run key are always appended, and late ticks are never dropped.

    Keys are partitioned across ``state_stores`` state stores, and each batch looks up only its own keys. The store
    count is fixed on the first run; allow one per hundred million expected keys.

    Keys never expire unless ``remember`` sets a state TTL. A key is then deduplicated for at least that long after
    arrival, and any one of its requests within a batch may be kept.
    """
    if remember is not None and remember < timedelta(milliseconds=1):
        raise ValueError("Run keys must be remembered for at least a millisecond.")
    requests = _extract_run_requests(ticks)
    keyed_df = requests.where("run_key != ''")
    deduplicated_df = (
        _deduplicate_with_state(keyed_df)
        if remember is None
        else _deduplicate_within_watermark(keyed_df, remember)
    )
    accepted_df = requests.where("coalesce(run_key, '') = ''").unionByName(
        deduplicated_df
    )
    with overridden(
        ticks.sparkSession,
        {**_ROCKSDB_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(state_stores)},
    ):
        return destination.for_each_batch(accepted_df, destination.add)


def _deduplicate_with_state(keyed_df: DataFrame) -> DataFrame:
    """Deduplicate requests across batches, storing only a ``seen`` flag per key.

    Each task deduplicates locally before the shuffle to avoid skew from hot keys.
    """

    def emit_first_request(
        _: tuple, requests: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        candidates = list(requests)
        if not state.exists:
            state.update((True,))
            yield (
                _earliest_per_run_key(pd.concat(candidates))
                if sum(map(len, candidates)) > 1
                else candidates[0]
            )

    locally_deduplicated_df = keyed_df.mapInPandas(
        lambda batches: map(_earliest_per_run_key, batches), keyed_df.schema
    )
    return locally_deduplicated_df.groupBy(*_RUN_KEY).applyInPandasWithState(
        emit_first_request,
        keyed_df.schema,
        "seen BOOLEAN",
        outputMode="append",
        timeoutConf="NoTimeout",
    )


def _earliest_per_run_key(requests: pd.DataFrame) -> pd.DataFrame:
    return requests.sort_values(["tick_id", "pos"]).drop_duplicates(_RUN_KEY)


def _deduplicate_within_watermark(
    keyed_df: DataFrame, remember: timedelta
) -> DataFrame:
    watermarked_df = keyed_df.withColumn("_arrival", current_timestamp()).withWatermark(
        "_arrival", as_interval(remember)
    )
    return watermarked_df.dropDuplicatesWithinWatermark(_RUN_KEY).drop("_arrival")
