"""Reports on the event log and the sensors that consume it."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tablewise.datasets import load, load_tables
from tablewise.functions.text import has_any_path_prefix
from tablewise.operators.history.assets import (
    asset_runs,
    latest_per_partition,
    sensor_cursors,
    unconsumed_events,
)
from tablewise.operators.history.events import (
    MATERIALIZATION,
    OBSERVATION,
    PLANNED,
    apply_wipes,
    asset_events,
    decode_events,
    filter_events,
)
from tablewise.operators.history.metrics import metric_series
from tablewise.operators.joins import union_all
from tablewise.operators.partitions.calendars import (
    Calendar,
    TickRule,
    assign_partitions,
)
from tablewise.operators.profile import profile_table
from tablewise.operators.ranking import keyset_page, top_n_with_ties
from tablewise.operators.sampling import sample_rows
from tablewise.plans import AS_OF
from tablewise.sources.outputs import publish_output

OFFICE_HOURS = TickRule(minutes=(0, 30), hours=(9, 17), weekdays=(1, 2, 3, 4, 5))
SPRING_CLOSINGS = TickRule(minutes=(30,), hours=(2, 9), days=(1, 10, 15), months=(3, 4))
BUSINESS_CALENDAR = Calendar((OFFICE_HOURS, SPRING_CLOSINGS), zone="America/Chicago")


def event_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event log: row count, and each column's type, null count, maximum length and distinct count."""
    return profile_table(load(spark, data_dir, "event_logs", as_stored=True))


def event_log_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return two deterministic samples of the event log, ``without`` and ``with`` replacement."""
    log = load(spark, data_dir, "event_logs")
    columns = ["id", "copies", "run_id", "event_type", "ts"]
    return union_all(
        sample_rows(log, ["id"], fraction, seed, with_replacement).select(
            lit(method).alias("method"), *columns
        )
        for method, with_replacement in [("without", False), ("with", True)]
    )


def event_log_pages(
    spark: SparkSession,
    data_dir: str,
    size: int = 200,
    n_pages: int = 3,
    offset: int = 100,
) -> DataFrame:
    """Paginate materializations: ``n_pages`` by cursor (newest first) and one page by offset (oldest first)."""
    events = filter_events(
        load(spark, data_dir, "event_logs"), types=[MATERIALIZATION]
    ).select("id", "asset_key", "ts")
    pages = {"offset": keyset_page(events, "id", size, offset=offset)}
    cursor = None
    for page_number in range(1, n_pages + 1):
        pages[f"newest_{page_number}"] = page = keyset_page(
            events, "id", size, cursor, ascending=False
        )
        cursor = page.cursor
    return union_all(
        page.rows.select(
            lit(name).alias("page_name"), "*", lit(page.has_more).alias("has_more")
        )
        for name, page in pages.items()
    )


def custom_calendar_buckets(
    spark: SparkSession, data_dir: str, calendar: Calendar = BUSINESS_CALENDAR
) -> DataFrame:
    """Count the events and distinct runs in each window of an irregular calendar."""
    bucketed = assign_partitions(load(spark, data_dir, "event_logs"), "ts", calendar)
    by_window = bucketed.groupBy("window_start", "window_end")
    return by_window.agg(
        count("*").alias("n_events"), count_distinct("run_id").alias("n_runs")
    )


def decode_asset_events(
    spark: SparkSession,
    data_dir: str,
    after: datetime = datetime(2024, 3, 8),
    before: datetime = datetime(2024, 4, 8),
    output: str | None = None,
) -> DataFrame:
    """Decode the materializations and observations in a time range, including their metadata and tags.

    The IDs of malformed events are written to ``output``.
    """
    log, assets, tags = load_tables(
        spark, data_dir, "event_logs", "asset_nodes", "asset_event_tags"
    )
    events = filter_events(
        log, types=[MATERIALIZATION, OBSERVATION], after=after, before=before
    )
    decoded = decode_events(apply_wipes(events, assets), tags)
    publish_output(decoded.unreadable.select("id"), output, "unreadable_events")
    return decoded.events.select(
        "id",
        "event_type",
        "ts",
        "asset_key",
        "partition_key",
        "row_count",
        "branch",
        "tags",
    )


def asset_metric_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each asset's numeric materialization metrics as series by partition or time, including gaps."""
    return metric_series(
        *load_tables(spark, data_dir, "event_logs", "asset_nodes"), as_of
    )


def latest_materializations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest materialization and the materialization count for each asset partition."""
    materializations = asset_events(
        *load_tables(spark, data_dir, "event_logs", "asset_nodes"), MATERIALIZATION
    )
    return latest_per_partition(materializations).withColumnRenamed(
        "n_events", "n_materializations"
    )


def asset_catalog(
    spark: SparkSession, data_dir: str, prefixes: Collection[str] = ("finance", "core")
) -> DataFrame:
    """List the assets under ``prefixes`` that have events since their last wipe, with their runs, newest first."""
    log, assets = load_tables(spark, data_dir, "event_logs", "asset_nodes")
    matching_events = log.filter(has_any_path_prefix("asset_key", prefixes))
    return asset_runs(
        asset_events(matching_events, assets, MATERIALIZATION, PLANNED, OBSERVATION)
    )


def sensor_unconsumed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest materialization per partition after each sensor's cursor."""
    log, assets, ticks = load_tables(
        spark, data_dir, "event_logs", "asset_nodes", "job_ticks"
    )
    return unconsumed_events(
        asset_events(log, assets, MATERIALIZATION), sensor_cursors(ticks)
    )


def latest_ticks_per_sensor(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the latest ``n`` successful or failed ticks for each sensor and schedule, including ties."""
    completed_ticks = load(spark, data_dir, "job_ticks").filter(
        "status IN ('SUCCESS', 'FAILURE')"
    )
    return top_n_with_ties(completed_ticks, ["instigator"], "ts", n).select(
        "id", "instigator", "place", "status", "ts"
    )
