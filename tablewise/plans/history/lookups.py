"""Event store jobs: look up events for selected failed runs and backfills, and purge events by run."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, desc, explode, lit

from tablewise.datasets import load_tables
from tablewise.functions.columns import literal
from tablewise.operators.history.events import MATERIALIZATION, apply_wipes
from tablewise.operators.joins import union_all
from tablewise.operators.ranking import top_k
from tablewise.operators.running import number_rows
from tablewise.session import checkpoint, run_concurrently
from tablewise.sources.event_store import EventStore
from tablewise.sources.tables import create_scratch_schema


def event_store_lookup(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    second_load_from: datetime = datetime(2024, 4, 14),
    n_runs: int = 5,
    asset_keys: Collection[str] = ("core/weather/readings",),
) -> DataFrame:
    """Load the event log into a store in two batches, then look up events by run and materializations by asset.

    The run lookup returns the events of the first and last ``n_runs`` failed runs, oldest first. The asset lookup
    returns the unwiped materializations of ``asset_keys`` and of the latest backfill's assets, newest first.
    """
    log, runs, targets, assets = load_tables(
        spark, data_dir, "event_logs", "runs", "backfill_targets", "asset_nodes"
    )
    store = _store_in_two_loads(log, schema, second_load_from)

    def lookup_by_run() -> DataFrame:
        first_and_last_runs = map(
            partial(top_k, runs.filter("status = 'FAILURE'"), k=n_runs),
            (["id"], [desc("id")]),
        )
        return _format_lookup_result(
            store.of_runs(union_all(first_and_last_runs)), "run", "run_id", col("id")
        )

    def lookup_by_asset() -> DataFrame:
        latest_targets = targets.filter(
            col("created_at") == targets.agg(F.max("created_at")).scalar()
        )
        requested_assets = spark.range(1).select(
            explode(lit(list(asset_keys))).alias("asset_key")
        )
        materializations = store.of_assets(
            union_all([latest_targets, requested_assets]), types=[MATERIALIZATION]
        )
        return _format_lookup_result(
            apply_wipes(materializations, assets),
            "asset",
            "asset_key",
            bitwise_not("id"),
        )

    return union_all(run_concurrently(spark, lookup_by_run, lookup_by_asset))


def event_store_purge(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    second_load_from: datetime = datetime(2024, 4, 14),
    statuses: Collection[str] = ("CANCELED",),
) -> DataFrame:
    """Load the log in two batches, purge events by run status, and count the remaining events per run and asset."""
    log, runs, assets = load_tables(
        spark, data_dir, "event_logs", "runs", "asset_nodes"
    )
    store = _store_in_two_loads(log, schema, second_load_from)
    store.delete_runs(runs.filter(col("status").isin(list(statuses))))

    def summarize(events: DataFrame, kind: str, key_col: str) -> DataFrame:
        grouped = events.groupBy(
            lit(kind).alias("lookup_kind"), col(key_col).alias("lookup_key")
        )
        return grouped.agg(count("*").alias("n_events"), F.max("id").alias("last_id"))

    return summarize(store.events(), "run", "run_id").union(
        summarize(store.of_assets(assets), "asset", "asset_key")
    )


def _store_in_two_loads(
    log: DataFrame, schema: str | None, cutoff: datetime
) -> EventStore:
    store = EventStore(
        log.sparkSession, schema or create_scratch_schema(log.sparkSession, "events")
    )
    store.add(log.filter(col("ts") < literal(cutoff)), load_no=1)
    store.add(log.filter(col("ts") >= literal(cutoff)), load_no=2)
    return store


def _format_lookup_result(
    events: DataFrame, kind: str, key_col: str, order_by: Column
) -> DataFrame:
    ranked = number_rows(checkpoint(events), [order_by], "place", by=[key_col], start=1)
    lookup_cols = lit(kind).alias("lookup_kind"), col(key_col).alias("lookup_key")
    return ranked.select(
        *lookup_cols, "id", "place", "event_type", "ts", "partition_key", "body"
    )
