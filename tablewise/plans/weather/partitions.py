"""Time partitioning and rollups of weather readings."""

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from tablewise.datasets import load
from tablewise.functions.text import parse_minute
from tablewise.operators.joins import union_all
from tablewise.operators.partitions.calendars import (
    Calendar,
    assign_partitions,
    downstream_window_starts,
)
from tablewise.plans.weather.readings import FIRST_DAY, LAST_DAY, readings_between
from tablewise.session import checkpoint, run_concurrently

CALENDARS = {
    "hourly": Calendar.hourly(minute=15),
    "daily_north": Calendar.daily(hour=2, minute=30, zone="America/Chicago"),
    "daily_south": Calendar.daily(hour=2, minute=30, zone="Australia/Sydney"),
    "weekly": Calendar.weekly(),
    "monthly": Calendar.monthly(day=15, hour=6, zone="Europe/Berlin"),
}


def assign_time_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per window for each of ``CALENDARS``, and for hourly windows that are end-inclusive."""
    raw_counts = (
        load(spark, data_dir, "temperatures")
        .groupBy("valid_at")
        .agg(count("*").alias("n_rows"))
    )
    minute_counts = checkpoint(
        raw_counts.select(parse_minute("valid_at").alias("minute"), "n_rows").dropna()
    )

    def count_rows(
        name: str, calendar: Calendar, end_closed: bool = False
    ) -> DataFrame:
        assigned = assign_partitions(minute_counts, "minute", calendar, end_closed)
        by_window = assigned.groupBy(
            lit(name).alias("calendar_name"),
            "partition_key",
            "window_start",
            "window_end",
        )
        return by_window.agg(F.sum("n_rows").alias("n_rows"))

    steps = [
        partial(count_rows, name, calendar) for name, calendar in CALENDARS.items()
    ]
    return union_all(
        run_concurrently(
            spark, *steps, partial(count_rows, "end_closed", Calendar.hourly(), True)
        )
    )


def temperature_grain_rollup(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Roll up each station's hourly partitions to days, complete weeks and trailing weeks in a single job."""
    start = datetime.combine(first_day, time())
    end = datetime.combine(last_day + timedelta(1), time())
    readings = readings_between(
        load(spark, data_dir, "temperatures"), first_day, last_day
    )
    by_station_day = readings.groupBy(
        "station", col("reading_ts").cast("date").cast("timestamp_ntz").alias("day")
    )
    daily = by_station_day.agg(
        # Count distinct hours with a bitmask (one bit per hour) to avoid an extra shuffle.
        expr("bit_count(bit_or(shiftleft(1, hour(reading_ts)))) AS n_hours"),
        count("*").alias("n_readings"),
        F.min("temperature_f").alias("min_f"),
        F.max("temperature_f").alias("max_f"),
    )
    window_starts_by_grain = {
        "daily": downstream_window_starts(col("day"), Calendar.daily(), start, end),
        "weekly": downstream_window_starts(col("day"), Calendar.weekly(), start, end),
        "trailing_7": downstream_window_starts(
            col("day"), Calendar.daily(), start, end, start_shift=-6
        ),
    }
    metrics = {"n_hours": F.sum, "n_readings": F.sum, "min_f": F.min, "max_f": F.max}
    return (
        daily.withColumns(window_starts_by_grain)
        .unpivot(daily.columns, list(window_starts_by_grain), "grain", "starts")
        .withColumn("window_start", explode("starts"))
        .groupBy("grain", "window_start", "station")
        .agg(*[agg_func(name).alias(name) for name, agg_func in metrics.items()])
        .select(
            "grain",
            Calendar.daily().key_of(col("window_start")).alias("partition_key"),
            "station",
            *metrics
        )
    )
