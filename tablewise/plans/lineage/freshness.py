"""Reports on asset data freshness and compliance with freshness policies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewise.datasets import load_tables
from tablewise.operators.history.events import (
    MATERIALIZATION,
    asset_events,
    filter_events,
)
from tablewise.operators.lineage import data_time
from tablewise.operators.lineage.freshness import (
    freshness_report,
    direct_data_times,
    filter_assets_with_policy,
)
from tablewise.operators.lineage.ledger import RootDataLedger
from tablewise.plans import AS_OF
from tablewise.plans.lineage.rebuilds import PROVENANCE_TABLES


def complete_through(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 20),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the time through which each time-only asset is fully materialized, both now and as of ``cutoff``."""
    log, assets = load_tables(spark, data_dir, "event_logs", "asset_nodes")
    cursor = filter_events(log, before=cutoff).agg(F.max("id")).scalar()
    materializations = asset_events(log, assets, MATERIALIZATION)
    return data_time.complete_through(
        materializations, assets, as_of, complete_now=None, complete_at_cursor=cursor
    )


def asset_data_time(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the timestamp of the oldest root data used by each asset's latest materialization."""
    log, tags, assets, deps = load_tables(spark, data_dir, *PROVENANCE_TABLES)
    return data_time.data_times(
        log, tags, assets, deps, as_of, wanted=assets.filter("NOT is_source")
    )


def root_data_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_update: datetime = datetime(2024, 4, 8),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Update the ledger in ``output`` and return the root assets and data times used by each materialization.

    A new ledger is initialized from the event log as of ``first_update``. Both new and existing ledgers are then
    updated incrementally.
    """
    log, *metadata_dfs = load_tables(spark, data_dir, *PROVENANCE_TABLES)
    ledger = RootDataLedger(spark, output)
    if ledger.position() is None:
        cursor = filter_events(log, before=first_update).agg(F.max("id")).first()[0]
        ledger.update(log.filter(col("id") <= cursor), *metadata_dfs, as_of)
    ledger.update(log, *metadata_dfs, as_of)
    return ledger.read()


def freshness_overdue(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the minutes overdue for each time-only or root asset under its freshness policy."""
    log, assets, deps = load_tables(
        spark, data_dir, "event_logs", "asset_nodes", "asset_deps"
    )
    data_times = direct_data_times(
        asset_events(log, assets, MATERIALIZATION), assets, deps, as_of
    )
    return freshness_report(data_times, assets, as_of)


def lineage_freshness_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the minutes overdue for each asset with a freshness policy, using data times derived from lineage."""
    log, tags, assets, deps = load_tables(spark, data_dir, *PROVENANCE_TABLES)
    return freshness_report(
        data_time.data_times(
            log, tags, assets, deps, as_of, filter_assets_with_policy(assets)
        ),
        assets,
        as_of,
    )
