"""Daily tables of weather readings. One job builds any number of days, and rebuilding a day overwrites it."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
)

from tablewise.datasets import load
from tablewise.operators.partitions.calendars import Calendar, downstream_window_starts
from tablewise.operators.quality.contracts import ColumnContract, TableContract
from tablewise.plans.weather.readings import FIRST_DAY, LAST_DAY, readings_between
from tablewise.sources.daily_tables import DailyTable, days_between
from tablewise.sources.slices import KeyDimension, read_slice
from tablewise.sources.tables import append_table, read_table, create_scratch_schema

TRAILING_DAYS = 7

_STATION_DAY_KEY = ["partition_key", "station"]


def _build_contract(**type_families: str) -> TableContract:
    type_families = dict.fromkeys(_STATION_DAY_KEY, "string") | type_families
    return TableContract(
        [ColumnContract(name, family) for name, family in type_families.items()]
    )


SUMMARY_CONTRACT = _build_contract(
    n_readings="integer", min_f="float", max_f="float", mean_f="float"
)
RECORDS_CONTRACT = _build_contract(total_readings="integer", record_high_f="float")
TRAILING_CONTRACT = _build_contract(
    n_readings="integer", max_f="float", build_no="integer"
)


def _with_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("day", col("reading_ts").cast("date"))


def _readings_with_day(temperatures: DataFrame, first: date, last: date) -> DataFrame:
    return _with_day(readings_between(temperatures, first, last))


def materialize_summary(
    temperatures: DataFrame, table: DailyTable, first: date, last: date | None = None
) -> None:
    """Write daily aggregates per station to a ``SUMMARY_CONTRACT`` table, for one day or an inclusive date range."""
    last = last or first
    by_station_day = _readings_with_day(temperatures, first, last).groupBy(
        col("day").cast("string").alias("partition_key"), "station"
    )
    summary = by_station_day.agg(
        count("*").alias("n_readings"),
        F.min("temperature_f").alias("min_f"),
        F.max("temperature_f").alias("max_f"),
        avg("temperature_f").alias("mean_f"),
    )
    table.publish(summary, days_between(first, last))


def backfill_records(
    temperatures: DataFrame,
    table: DailyTable,
    first: date,
    last: date,
    days_per_step: int = 31,
) -> None:
    """Backfill a ``RECORDS_CONTRACT`` table with each station's cumulative reading count and record high.

    Values accumulate from ``first`` through ``last``, so each day depends on the previous one. Each step reads the last
    completed day and computes a batch of days, so an interrupted backfill resumes without rewriting completed days.
    """
    start = table.first_unfinished(first)
    while start <= last:
        end = min(start + timedelta(days_per_step - 1), last)
        increments = (
            _readings_with_day(temperatures, start, end)
            .groupBy("station", "day")
            .agg(
                count("*").alias("total_readings"),
                F.max("temperature_f").alias("record_high_f"),
            )
        )
        if start > first:
            previous = table.read([start - timedelta(1)]).withColumn(
                "day", col("partition_key").cast("date")
            )
            increments = increments.unionByName(previous.drop("partition_key"))
        table.publish(
            _forward_fill_running_totals(increments, start, end),
            days_between(start, end),
        )
        start = end + timedelta(1)


def _forward_fill_running_totals(
    increments: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute running totals per station and forward-fill missing days. Expects at most one row per station and day."""
    station_window = Window.partitionBy("station").orderBy("day")
    totals = increments.select(
        "station",
        F.sum("total_readings").over(station_window).alias("total_readings"),
        F.max("record_high_f").over(station_window).alias("record_high_f"),
        sequence("day", coalesce(lead("day").over(station_window) - 1, lit(end))).alias(
            "days"
        ),
    )
    daily = totals.withColumn("day", explode("days")).filter(col("day") >= start)
    return daily.select(
        col("day").cast("string").alias("partition_key"),
        "station",
        "total_readings",
        "record_high_f",
    )


def store_readings(readings: DataFrame, upstream: str) -> None:
    """Append valid readings to an upstream table partitioned by day."""
    append_table(_with_day(readings), upstream, partition_by=["day"])


def _explode_downstream_days(first: date, last: date) -> Column:
    """Explode ``day`` into the downstream days (``reader``) in ``[first, last]`` whose trailing week includes it."""
    start = datetime.combine(first, time())
    end = datetime.combine(last + timedelta(1), time())
    starts = downstream_window_starts(
        col("day").cast("timestamp_ntz"),
        Calendar.daily(),
        start,
        end,
        1 - TRAILING_DAYS,
    )
    return explode(starts.cast("array<date>")).alias("reader")


def build_trailing_weeks(
    upstream: str, table: DailyTable, days: Collection[date], first: date, build_no: int
) -> None:
    """Write trailing 7-day aggregates for ``days`` to a ``TRAILING_CONTRACT`` table, ignoring data before ``first``."""
    input_days = {
        day - timedelta(offset) for day in days for offset in range(TRAILING_DAYS)
    }
    readings = read_slice(
        read_table(table.spark, upstream),
        [KeyDimension("day", [d for d in input_days if d >= first])],
    )
    daily = readings.groupBy("station", "day").agg(
        count("*").alias("n"), F.max("temperature_f").alias("high")
    )
    trailing_weeks = (
        daily.select("*", _explode_downstream_days(min(days), max(days)))
        .filter(KeyDimension("reader", days).condition())
        .groupBy("reader", "station")
        .agg(F.sum("n").alias("n_readings"), F.max("high").alias("max_f"))
        .selectExpr(
            "CAST(reader AS STRING) AS partition_key", "station", "n_readings", "max_f"
        )
        .withColumn("build_no", lit(build_no))
    )
    table.publish(trailing_weeks, days)


def process_late_readings(
    late_readings: DataFrame,
    upstream: str,
    table: DailyTable,
    first: date,
    last: date,
    build_no: int,
) -> None:
    """Append late-arriving readings and rebuild only the affected trailing weeks from ``first`` through ``last``."""
    store_readings(late_readings, upstream)
    late_days = (
        _with_day(late_readings).select("day").filter(col("day") >= first).distinct()
    )
    affected_days = late_days.select(_explode_downstream_days(first, last)).distinct()
    if days := [row.reader for row in affected_days.collect()]:
        build_trailing_weeks(upstream, table, days, first, build_no)


def daily_partition_materialize(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    date_ranges: Collection[tuple[date, date]] = (
        (FIRST_DAY, LAST_DAY),
        (date(2024, 3, 10), date(2024, 3, 31)),
    ),
) -> DataFrame:
    """Materialize the daily summary for each date range in order. Ranges may overlap."""
    table = DailyTable(
        spark,
        f"{schema or create_scratch_schema(spark, 'weather')}.daily_summary",
        SUMMARY_CONTRACT,
    )
    for first, last in date_ranges:
        materialize_summary(load(spark, data_dir, "temperatures"), table, first, last)
    return table.read()


def self_dependent_backfill(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    end_dates: Collection[date] = (date(2024, 3, 20), LAST_DAY),
) -> DataFrame:
    """Backfill each station's running records through each end date in turn, resuming from the stored state."""
    table = DailyTable(
        spark,
        f"{schema or create_scratch_schema(spark, 'weather')}.running_records",
        RECORDS_CONTRACT,
    )
    for end_date in end_dates:
        backfill_records(
            load(spark, data_dir, "temperatures"), table, FIRST_DAY, end_date
        )
    return table.read()
