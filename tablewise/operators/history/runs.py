"""Run filters and summaries."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from tablewise.functions.columns import matches_allowed_values, literal, within
from tablewise.functions.missing import nan_to_null
from tablewise.operators.history.events import MATERIALIZATION
from tablewise.operators.history.tags import ROOT_RUN, tag_columns
from tablewise.operators.joins import broadcast_if_small, join_groups
from tablewise.operators.partitions.coverage import flatten_ranges
from tablewise.operators.partitions.spine import PARTITIONED, partitions
from tablewise.operators.ranking import latest_per_key
from tablewise.session import checkpoint

# Maps each run lifecycle event type to the resulting run status.
EVENT_TYPE_TO_STATUS = {
    "RUN_ENQUEUED": "QUEUED",
    "RUN_STARTING": "STARTING",
    "RUN_START": "STARTED",
    "RUN_SUCCESS": "SUCCESS",
    "RUN_FAILURE": "FAILURE",
    "RUN_CANCELING": "CANCELING",
    "RUN_CANCELED": "CANCELED",
}
FINISHED_STATUSES = ("SUCCESS", "FAILURE", "CANCELED")


def filter_runs(
    runs: DataFrame,
    *,
    run_ids: Collection[str] | None = None,
    jobs: Collection[str] | None = None,
    statuses: Collection[str] | None = None,
    created_after: datetime | None = None,
    created_before: datetime | None = None,
    updated_after: datetime | None = None,
    updated_before: datetime | None = None,
) -> DataFrame:
    """Return runs matching all given filters. Bounds are exclusive. Use ``tags.match_tags`` to filter by tag."""
    return runs.filter(
        matches_allowed_values(
            {"run_id": run_ids, "job_name": jobs, "status": statuses}
        )
        & within(col("create_timestamp"), created_after, created_before, strict=True)
        & within(col("update_timestamp"), updated_after, updated_before, strict=True)
    )


def count_events(event_type: str) -> Column:
    """Return an aggregate expression that counts events of the given type."""
    return count_if(col("event_type") == event_type)


def _last_event_time(event_type: str) -> Column:
    return F.max(when(col("event_type") == event_type, col("ts")))


def run_stats(log: DataFrame) -> DataFrame:
    """Return event counts and lifecycle times per run. ``ended_at`` prefers success, then failure, then cancellation."""
    return log.groupBy("run_id").agg(
        count_events("STEP_SUCCESS").alias("steps_succeeded"),
        count_events("STEP_FAILURE").alias("steps_failed"),
        count_events(MATERIALIZATION).alias("materializations"),
        count_events("STEP_EXPECTATION_RESULT").alias("expectations"),
        _last_event_time("RUN_ENQUEUED").alias("enqueued_at"),
        _last_event_time("RUN_STARTING").alias("launched_at"),
        _last_event_time("RUN_START").alias("started_at"),
        coalesce(
            *map(_last_event_time, ["RUN_SUCCESS", "RUN_FAILURE", "RUN_CANCELED"])
        ).alias("ended_at"),
    )


def logged_statuses(log: DataFrame) -> DataFrame:
    """Derive each run's ``status`` from its latest lifecycle event, with that event's ``event_id`` and ``event_ts``."""
    lifecycle_events = log.filter(col("event_type").isin(*EVENT_TYPE_TO_STATUS))
    events = lifecycle_events.selectExpr(
        "run_id", "event_type AS status", "id AS event_id", "ts AS event_ts"
    )
    return latest_per_key(events, ["run_id"], ["event_id"]).replace(
        EVENT_TYPE_TO_STATUS, subset=["status"]
    )


def status_changes(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return runs whose stored ``old_status`` differs from the ``new_status`` derived from the log."""
    new_statuses = logged_statuses(log).withColumnRenamed("status", "new_status")
    return (
        runs.selectExpr("run_id", "status AS old_status")
        .join(new_statuses, "run_id")
        .filter("old_status != new_status")
    )


def partition_runs(runs: DataFrame, assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest run per job partition, with the number of the job's partitions that share its status."""
    key_cols = ["job_name", "partition_key"]
    job_assets = assets.filter(f"job_name IS NOT NULL AND {PARTITIONED}")
    expected_partitions = (
        partitions(job_assets, as_of, keep=["job_name"]).select(*key_cols).distinct()
    )
    # The store uses 0 as a sentinel for timestamps that were never recorded.
    start, end = [
        nullif(nan_to_null(name), lit(0.0)) for name in ("start_time", "end_time")
    ]
    durations = runs.dropna(subset=key_cols).select(
        *key_cols, "id", "run_id", "status", (end - start).alias("duration_seconds")
    )
    latest_runs = latest_per_key(durations, key_cols, ["id"]).drop("id")
    summary = checkpoint(
        expected_partitions.join(latest_runs, key_cols, "left").fillna(
            {"status": "NOT_STARTED"}
        )
    )
    status_counts = summary.groupBy("job_name", "status").agg(
        count("*").alias("n_same_status")
    )
    return join_groups(
        summary, broadcast_if_small(status_counts), ["job_name", "status"]
    )


def job_timeline(runs: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Flatten each job's runs into non-overlapping time ranges, each with its highest-priority ``status``.

    A run spans from its logged start to its logged end. Unfinished runs are treated as RUNNING until ``as_of``.
    """
    is_finished = col("status").isin(*FINISHED_STATUSES)
    run_times = run_stats(log.filter(col("event_type").isin(*EVENT_TYPE_TO_STATUS)))
    ranges = runs.join(run_times, "run_id").select(
        "job_name",
        when(is_finished, col("status")).otherwise("RUNNING").alias("status"),
        col("started_at").alias("range_start"),
        when(is_finished, col("ended_at")).otherwise(literal(as_of)).alias("range_end"),
    )
    return flatten_ranges(
        ranges, ["job_name"], priority=["FAILURE", "CANCELED", "RUNNING", "SUCCESS"]
    )


def retry_groups(
    runs: DataFrame, run_tags: DataFrame, statuses: Collection[str]
) -> DataFrame:
    """Return root runs whose retry group has a run in ``statuses``, with the matching ``run_ids``, newest first.

    ``group_size`` counts the root run, even if it was deleted, and all of its retries regardless of status.
    """
    root_tags = tag_columns(run_tags, "run_id", {"_root": ROOT_RUN})
    with_root = runs.join(root_tags, "run_id", "left").withColumn(
        "root_run_id", coalesce("_root", "run_id")
    )
    matching_runs = collect_list(
        when(col("status").isin(list(statuses)), struct("id", "run_id"))
    )
    groups = with_root.groupBy("root_run_id").agg(
        expr("1 + count_if(run_id != root_run_id) AS group_size"),
        sort_array(matching_runs, asc=False)["run_id"].alias("run_ids"),
    )
    root_statuses = runs.selectExpr("run_id AS root_run_id", "status AS root_status")
    matching_groups = groups.filter("size(run_ids) > 0").join(
        root_statuses, "root_run_id", "left"
    )
    return matching_groups.select("root_run_id", "root_status", "group_size", "run_ids")
