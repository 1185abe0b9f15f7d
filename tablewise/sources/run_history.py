"""Run history storage: runs, run tags, events, event tags and the assets that have events.

All run data is partitioned by the ``week`` the run was created and clustered by ``run_id``. A purge therefore scans
only the affected partitions and uses bucketed or broadcast joins to avoid a shuffle. Each asset tracks the ``weeks``
in which it has events, so checking for remaining events does not require scanning other partitions.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
)

from tablewise.functions.times import truncate_to_week
from tablewise.operators.joins import enrich_join, measured_checkpoint
from tablewise.session import run_concurrently
from tablewise.sources.clustering import Clustering
from tablewise.sources.tables import delete_by_cluster_key, read_table, replace_table

HISTORY_TABLES = ("runs", "run_tags", "event_logs", "asset_event_tags", "asset_keys")
HISTORY_BUCKETS = 4
# Partition value for rows with no matching run. This partition is never purged.
NULL_WEEK_SENTINEL = date.max


def store_runs(
    runs: DataFrame, table: str, buckets: int = HISTORY_BUCKETS
) -> DataFrame:
    """Write runs to a table partitioned and bucketed for efficient lookups and deletes, and return the stored table."""
    return _write_bucketed_by_run(
        runs.withColumn("week", truncate_to_week("create_timestamp")), table, buckets
    )


def store_history(
    schema: str,
    runs: DataFrame,
    run_tags: DataFrame,
    event_logs: DataFrame,
    event_tags: DataFrame,
    buckets: int = HISTORY_BUCKETS,
) -> None:
    """Overwrite the ``HISTORY_TABLES`` in ``schema``. Event tags are enriched with their event's ``run_id``."""
    run_weeks_df = measured_checkpoint(
        runs.select("run_id", truncate_to_week("create_timestamp").alias("week"))
    )
    events_df, tags_df = (
        enrich_join(df, run_weeks_df, ["run_id"], "left")
        for df in (event_logs, run_tags)
    )
    asset_tags_df = event_tags.join(
        events_df.selectExpr("id AS event_id", "run_id", "week"), "event_id", "left"
    )
    child_tables = {
        "run_tags": tags_df,
        "event_logs": events_df,
        "asset_event_tags": asset_tags_df,
    }
    run_concurrently(
        runs.sparkSession,
        partial(store_runs, runs, f"{schema}.runs", buckets),
        *[
            partial(_write_bucketed_by_run, df, f"{schema}.{name}", buckets)
            for name, df in child_tables.items()
        ],
        partial(
            replace_table,
            _collect_weeks_by_asset(_fill_null_weeks(events_df)),
            f"{schema}.asset_keys",
        ),
    )


def purge_runs(spark: SparkSession, schema: str, condition: Column | str) -> None:
    """Delete runs matching ``condition``, cascading to their dependent rows and to assets with no remaining events.

    The runs themselves are deleted last, so a failed purge can be retried without leaving orphaned rows.
    """
    purge_keys_df = (
        read_table(spark, f"{schema}.runs").filter(condition).select("run_id", "week")
    )
    weeks = [row.week for row in purge_keys_df.select("week").distinct().collect()]
    if not weeks:
        return

    def delete_from(table_name: str) -> None:
        delete_by_cluster_key(
            purge_keys_df, f"{schema}.{table_name}", within=col("week").isin(weeks)
        )

    run_concurrently(
        spark,
        *[
            partial(delete_from, name)
            for name in ("run_tags", "event_logs", "asset_event_tags")
        ],
    )
    _refresh_asset_weeks(spark, schema, weeks)
    delete_from("runs")


def _fill_null_weeks(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "week", coalesce("week", lit(NULL_WEEK_SENTINEL.isoformat()).cast("date"))
    )


def _write_bucketed_by_run(rows: DataFrame, table: str, buckets: int) -> DataFrame:
    return replace_table(
        _fill_null_weeks(rows),
        table,
        ["week"],
        clustering=Clustering("run_id", buckets, ["id"]),
    )


def _collect_weeks_by_asset(events_df: DataFrame) -> DataFrame:
    return (
        events_df.filter("asset_key IS NOT NULL")
        .groupBy("asset_key")
        .agg(collect_set("week").alias("weeks"))
    )


def _refresh_asset_weeks(spark: SparkSession, schema: str, weeks: list[date]) -> None:
    """Recompute which of the given weeks still have events for each asset, and drop assets with no remaining weeks."""
    remaining_df = _collect_weeks_by_asset(
        read_table(spark, f"{schema}.event_logs").filter(col("week").isin(weeks))
    )
    remaining_df = measured_checkpoint(
        remaining_df.withColumnRenamed("weeks", "remaining")
    )
    assets_df = enrich_join(
        read_table(spark, f"{schema}.asset_keys"), remaining_df, ["asset_key"], "left"
    )
    updated_weeks = concat(
        array_except("weeks", lit(weeks)), coalesce("remaining", array())
    ).alias("weeks")
    replace_table(
        assets_df.select("asset_key", updated_weeks).filter("size(weeks) > 0"),
        f"{schema}.asset_keys",
    )
