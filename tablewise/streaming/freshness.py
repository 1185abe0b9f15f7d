"""Incrementally track how overdue each root asset is at every daily freshness evaluation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    greatest,
    lag,
    lit,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tablewise.operators.history.events import MATERIALIZATION, asset_events
from tablewise.operators.layout import spread_out
from tablewise.operators.lineage.freshness import (
    due_time,
    minutes_overdue,
    root_assets,
    filter_assets_with_policy,
)
from tablewise.session import checkpoint
from tablewise.sources.tables import append_table, read_table, table_exists
from tablewise.streaming.io import Destination

_EVALUATION_KEY = ["asset_key", "evaluated_at"]
# Sentinel partition for the evaluations' due times, which do not come from any micro-batch.
_PLANNED_BATCH_ID = "-1L"


def track_freshness(
    event_log: DataFrame,
    assets: DataFrame,
    deps: DataFrame,
    start_date: date,
    end_date: date,
    destination: Destination,
) -> StreamingQuery:
    """Maintain a freshness evaluation for each root asset with a policy at every UTC midnight in a date range.

    Each batch stores only the latest ``record`` per asset and day, under the first evaluation it applies to.
    ``get_freshness_evaluations`` forward-fills it on read, so a late event also corrects later evaluations. Records
    after ``end_date`` are retained, so restarting with a later ``end_date`` adds evaluations without rereading the log.
    """
    spark = event_log.sparkSession
    monitored_assets = checkpoint(filter_assets_with_policy(root_assets(assets, deps)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        next_midnight = date_add(
            (col("ts") - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
        )
        first_evaluated_at = (
            greatest(next_midnight, lit(start_date))
            .cast("timestamp_ntz")
            .alias("evaluated_at")
        )
        updates = (
            asset_events(batch_df, monitored_assets, MATERIALIZATION)
            .groupBy("asset_key", first_evaluated_at)
            .agg(F.max(struct("id", "ts")).alias("record"))
            .join(monitored_assets, "asset_key", "left_semi")
            .selectExpr(
                "*",
                "CAST(NULL AS TIMESTAMP_NTZ) AS due_at",
                "CAST(NULL AS DOUBLE) AS max_lag_minutes",
            )
        )
        destination.merge(updates, batch_id, _aggregate_by_evaluation)

    planned_df = _planned_evaluations(
        monitored_assets, start_date, end_date
    ).withColumn("batch_no", expr(_PLANNED_BATCH_ID))
    if table_exists(spark, destination.table):
        existing_df = read_table(spark, destination.table).filter(
            f"batch_no = {_PLANNED_BATCH_ID}"
        )
        planned_df = planned_df.join(existing_df, _EVALUATION_KEY, "left_anti")
    append_table(planned_df, destination.table, partition_by=["batch_no"])
    return destination.for_each_batch(event_log, process_batch)


def get_freshness_evaluations(stored: DataFrame) -> DataFrame:
    """Compute ``minutes_overdue`` and ``previous_minutes_overdue`` from the table written by ``track_freshness``."""
    # The window holds one row per asset and day, regardless of event volume.
    asset_window = Window.partitionBy("asset_key").orderBy("evaluated_at")
    return (
        _aggregate_by_evaluation(stored)
        .withColumn("data_time", F.max("record").over(asset_window)["ts"])
        .filter("due_at IS NOT NULL")
        .select(*_EVALUATION_KEY, minutes_overdue().alias("minutes_overdue"))
        .withColumn(
            "previous_minutes_overdue", lag("minutes_overdue").over(asset_window)
        )
    )


def _planned_evaluations(
    monitored_assets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build one evaluation per asset and day, with the policy's due time and maximum lag and a null ``record``."""
    evaluation_times = sequence(
        lit(start_date), lit(end_date), expr("INTERVAL 1 DAY")
    ).cast("array<timestamp_ntz>")
    date_spine = spread_out(monitored_assets, ["asset_key"]).withColumn(
        "evaluated_at", explode(evaluation_times)
    )
    null_record = (
        lit(None).cast("struct<id: bigint, ts: timestamp_ntz>").alias("record")
    )
    return date_spine.select(
        *_EVALUATION_KEY,
        null_record,
        due_time(col("evaluated_at")).alias("due_at"),
        "max_lag_minutes",
    )


def _aggregate_by_evaluation(rows: DataFrame) -> DataFrame:
    agg_exprs = [
        F.max(name).alias(name) for name in ("record", "due_at", "max_lag_minutes")
    ]
    return rows.groupBy(*_EVALUATION_KEY).agg(*agg_exprs)
