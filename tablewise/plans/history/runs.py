"""Reports on runs and their steps."""

from collections.abc import Collection, Mapping
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tablewise.datasets import load, load_tables
from tablewise.operators.history import runs, steps
from tablewise.operators.history.assets import latest_asset_runs
from tablewise.operators.history.events import MATERIALIZATION, PLANNED, asset_events
from tablewise.operators.history.tags import match_tags, tag_columns, tag_usage
from tablewise.operators.joins import union_all
from tablewise.operators.ranking import top_n_per_group
from tablewise.plans import AS_OF

PRODUCTION_DATA_RUNS = MappingProxyType(
    {"team": ("data", "platform"), "env": ("prod",)}
)


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's step outcomes, materializations, expectations and lifecycle timestamps."""
    return runs.run_stats(load(spark, data_dir, "event_logs"))


def step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, timestamps and attempt count of each step."""
    return steps.step_stats(load(spark, data_dir, "event_logs"))


def step_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time interval of each step attempt, including retries."""
    return steps.step_attempts(load(spark, data_dir, "event_logs"))


def step_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named setup intervals (markers) of each step."""
    return steps.step_markers(load(spark, data_dir, "event_logs"))


def partition_step_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's outcome per partition and its failure rate, for all partitioned jobs."""
    return steps.step_matrix(*load_tables(spark, data_dir, "runs", "event_logs"))


def partition_run_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the status and duration of the latest run for each job partition."""
    return runs.partition_runs(
        *load_tables(spark, data_dir, "runs", "asset_nodes"), as_of
    )


def job_run_timeline(
    spark: SparkSession,
    data_dir: str,
    jobs: Collection[str] | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build a timeline for each of ``jobs`` (all by default), merging overlapping runs into single-status ranges."""
    runs_df, log = load_tables(spark, data_dir, "runs", "event_logs")
    return runs.job_timeline(runs.filter_runs(runs_df, jobs=jobs), log, as_of)


def asset_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run to plan or materialize each asset, and whether the asset is pending or in progress."""
    log, assets, runs_df = load_tables(
        spark, data_dir, "event_logs", "asset_nodes", "runs"
    )
    return latest_asset_runs(
        asset_events(log, assets, PLANNED, MATERIALIZATION), assets, runs_df, log
    )


def run_retry_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by the root run of their retry chain."""
    groups = runs.retry_groups(
        *load_tables(spark, data_dir, "runs", "run_tags"), statuses=["FAILURE"]
    )
    return groups.withColumnRenamed("run_ids", "failed_run_ids")


def latest_runs_matching_tags(
    spark: SparkSession,
    data_dir: str,
    tag_filters: Mapping[str, Collection[str]] = PRODUCTION_DATA_RUNS,
    n: int = 3,
) -> DataFrame:
    """Return the latest ``n`` runs matching ``tag_filters`` for each job and for each team."""
    runs_df, tags = load_tables(spark, data_dir, "runs", "run_tags")
    teams = tag_columns(tags, "run_id", {"team": "team"})
    buckets = (
        match_tags(runs_df, tags, "run_id", tag_filters)
        .join(teams, "run_id", "left")
        .selectExpr(
            "stack(2, 'job', job_name, 'team', team) AS (bucket_by, bucket)",
            "id",
            "run_id",
            "status",
        )
    )
    latest_runs = top_n_per_group(
        buckets.dropna(subset=["bucket"]), ["bucket_by", "bucket"], [desc("id")], n
    )
    return latest_runs.select("bucket_by", "bucket", "place", "run_id", "status")


def tag_catalog(
    spark: SparkSession,
    data_dir: str,
    keys: Collection[str] | None = None,
    value_prefix: str | None = None,
) -> DataFrame:
    """List the distinct run and event tag values, with the number of runs or events that use each."""
    tag_tables = {
        "run": ("run_tags", "run_id"),
        "event": ("asset_event_tags", "event_id"),
    }
    return union_all(
        tag_usage(load(spark, data_dir, table), id_col, keys, value_prefix).select(
            lit(kind).alias("owner_kind"), "*"
        )
        for kind, (table, id_col) in tag_tables.items()
    )
