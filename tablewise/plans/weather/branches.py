"""Hourly weather readings, read through a development branch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablewise.operators.history.events import (
    MATERIALIZATION,
    asset_events,
    filter_events,
)
from tablewise.operators.partitions.calendars import Calendar, assign_partitions
from tablewise.plans.weather.readings import valid_readings
from tablewise.sources.branches import Branch

READINGS_ASSET = "core/weather/readings"


def hourly_readings(temperatures: DataFrame) -> DataFrame:
    """Return the valid readings with an hourly ``partition_key`` and a ``day`` column for storage partitioning."""
    bucketed = assign_partitions(
        valid_readings(temperatures), "reading_ts", Calendar.hourly()
    )
    return bucketed.drop("window_start", "window_end").withColumn(
        "day", col("reading_ts").cast("date")
    )


def summarize_branch(
    branch: Branch, log: DataFrame, assets: DataFrame, asset_key: str = READINGS_ASSET
) -> DataFrame:
    """Return the source store, reading count and maximum temperature for each hourly partition the branch reads."""
    materializations = asset_events(
        filter_events(log, asset_keys=[asset_key]), assets, MATERIALIZATION
    )
    by_hour = branch.read(materializations).groupBy("partition_key", "read_from")
    return by_hour.agg(
        count("*").alias("n_readings"), F.max("temperature_f").alias("max_value")
    )
