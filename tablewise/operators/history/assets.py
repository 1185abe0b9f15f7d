"""Asset history derived from the event log. All functions expect events with asset wipes already applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, when

from tablewise.functions.times import epoch_micros
from tablewise.operators.history.events import MATERIALIZATION
from tablewise.operators.history.runs import FINISHED_STATUSES
from tablewise.operators.history.steps import step_stats
from tablewise.operators.joins import enrich_join, union_all
from tablewise.operators.ordered_joins import join_earlier
from tablewise.operators.partitions.spine import PARTITION
from tablewise.operators.ranking import latest_per_key
from tablewise.operators.running import (
    WHOLE_GROUP,
    running_count,
    running_max,
    with_running_aggregates,
)
from tablewise.session import checkpoint

MIN_EVENT_ID = -(2**63) + 1
MAX_EVENT_ID = 2**63 - 1


def latest_per_partition(events: DataFrame) -> DataFrame:
    """Return the ``event_id``, ``run_id`` and ``ts`` of each asset partition's latest event, plus ``n_events``."""
    records = events.selectExpr(*PARTITION, "id AS event_id", "run_id", "ts")
    return latest_per_key(records, PARTITION, ["event_id"], n_events=count("*"))


def asset_runs(events: DataFrame) -> DataFrame:
    """Return each asset's runs, ranked newest first in ``place``, with the asset's latest materialization ID."""
    runs_per_asset = events.groupBy("asset_key", "run_id").agg(
        F.max("ts").alias("last_event_at"),
        F.max(when(col("event_type") == MATERIALIZATION, col("id"))).alias("_written"),
    )
    return with_running_aggregates(
        checkpoint(runs_per_asset),
        by=["asset_key"],
        order=[-epoch_micros("last_event_at"), "run_id"],
        place=running_count(),
        last_materialization_id=running_max("_written", WHOLE_GROUP),
    ).select("asset_key", "run_id", "place", "last_event_at", "last_materialization_id")


def latest_asset_runs(
    events: DataFrame, assets: DataFrame, runs: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the run of each asset's latest event, with the asset's ``progress`` if that run is unfinished.

    An asset is UNSTARTED until both the run and its op's step have started, then IN_PROGRESS while the step runs.
    Step statistics are computed from ``log`` only for these unfinished runs.
    """
    latest_runs = events.groupBy("asset_key").agg(
        max_by("run_id", "id").alias("run_id")
    )
    latest_runs = checkpoint(
        latest_runs.join(
            runs.selectExpr("run_id", "status AS run_status"), "run_id", "left"
        )
    )
    unfinished_runs = (
        latest_runs.filter(~col("run_status").isin(*FINISHED_STATUSES))
        .select("run_id")
        .distinct()
    )
    steps = step_stats(enrich_join(log, unfinished_runs, ["run_id"], "left_semi"))
    step_statuses = steps.selectExpr(
        "run_id", "step_key AS op_name", "status AS step_status"
    )
    progress = (
        when(
            col("run_status").isNull() | col("run_status").isin(*FINISHED_STATUSES),
            None,
        )
        .when(
            expr("run_status NOT IN ('STARTED', 'CANCELING') OR step_status IS NULL"),
            "UNSTARTED",
        )
        .when(col("step_status") == "IN_PROGRESS", "IN_PROGRESS")
    )
    return (
        latest_runs.join(assets.select("asset_key", "op_name"), "asset_key")
        .join(step_statuses, ["run_id", "op_name"], "left")
        .select("asset_key", "run_id", "run_status", progress.alias("progress"))
    )


def sensor_cursors(ticks: DataFrame) -> DataFrame:
    """Return the ``cursor_id`` of the latest tick for each ``instigator`` and monitored asset."""
    grouped_ticks = ticks.filter("asset_key IS NOT NULL").groupBy(
        "instigator", "asset_key"
    )
    return grouped_ticks.agg(max_by("cursor_id", "id").alias("cursor_id"))


def unconsumed_events(events: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the latest unconsumed event and the unconsumed count (``n_new``) for each cursor and partition.

    To avoid joining every event to every cursor, each cursor is joined only to the partitions with newer events. The
    result is unioned with the events and ordered by ID, so a running count gives the number already consumed.
    """
    cursors = checkpoint(
        cursors.withColumn("cursor_id", coalesce("cursor_id", lit(MIN_EVENT_ID)))
    )
    min_cursors = cursors.groupBy("asset_key").agg(F.min("cursor_id").alias("_slowest"))
    pending = enrich_join(events, min_cursors, ["asset_key"]).filter("id > _slowest")
    pending = checkpoint(pending.select(*PARTITION, "id", "run_id", "ts"))
    updates = join_earlier(
        latest_per_partition(pending), cursors, ["asset_key"], "event_id", "cursor_id"
    )
    combined = checkpoint(
        union_all(
            [
                pending.select(*PARTITION, "id"),
                updates.withColumnRenamed("cursor_id", "id"),
            ]
        )
    )
    is_event = col("instigator").isNull()
    with_counts = with_running_aggregates(
        combined, PARTITION, ["id", "instigator"], _consumed=running_count(is_event)
    )
    return with_counts.filter(~is_event).selectExpr(
        "instigator", *PARTITION, "event_id", "run_id", "n_events - _consumed AS n_new"
    )
