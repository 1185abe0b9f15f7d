"""Reports per weather station."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr
from pyspark.sql.types import StructType

from tablewise.datasets import SCHEMAS, load
from tablewise.functions.missing import empty_to_null
from tablewise.functions.text import parse_decimal, parse_minute
from tablewise.operators.fan_out import map_groups
from tablewise.operators.joins import enrich_join
from tablewise.operators.quality.checks import converts, failure_cases
from tablewise.operators.ranking import rows_at_group_max, top_n_per_group
from tablewise.operators.statistics import describe_approx
from tablewise.plans.weather.readings import valid_readings
from tablewise.session import run_concurrently
from tablewise.sources.files import read_files
from tablewise.sources.outputs import OutputFolder

GAP_THRESHOLD = np.timedelta64(24, "h")
GAP_SCHEMA = (
    "station STRING, gap_start TIMESTAMP_NTZ, gap_end TIMESTAMP_NTZ, gap_minutes BIGINT"
)


def _empty_strings_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[empty_to_null(name).alias(name) for name in df.columns])


def run_peak_report(
    spark: SparkSession, source: str, target: str, **reader_options: Any
) -> DataFrame:
    """Report each listed station's maximum-temperature readings, including ties, along with its address.

    Reads the ``temperatures`` and ``stations`` CSV directories under ``source``. Each step writes a CSV table that the
    next step reads. All four tables are replaced atomically in the ``OutputFolder`` at ``target``.
    """
    temperatures, stations = [
        _empty_strings_to_null(
            read_files(
                spark, f"{source}/{name}", "csv", SCHEMAS[name], **reader_options
            )
        )
        for name in ("temperatures", "stations")
    ]
    readings = temperatures.withColumn("temperature_f", parse_decimal("tmpf")).dropna(
        subset=["station"]
    )
    full_address = expr(
        "'Country: ' || country || ', State: ' || state_code || ', Zip: ' || zip AS full_address"
    )
    peaks = rows_at_group_max(readings, ["station"], "temperature_f")
    with OutputFolder(spark, target).release() as release:
        peaks, addresses = run_concurrently(
            spark,
            partial(release.write, peaks, "peak_readings", "csv"),
            partial(
                release.write,
                stations.select("*", full_address),
                "station_addresses",
                "csv",
            ),
        )
        enriched_peaks = enrich_join(
            peaks, addresses.select("station", "full_address"), ["station"]
        )
        report = release.write(
            enriched_peaks, "address_temperatures", "csv"
        ).selectExpr(
            "station AS airport_code",
            "valid_at",
            "temperature_f",
            "full_address || ', temp (Fahrenheit): ' || tmpf AS temperature_info",
        )
        return release.write(report, "report", "csv")


def hottest_dates(
    spark: SparkSession, data_dir: str, output: str | None = None, n: int = 10
) -> DataFrame:
    """Write each station's daily highs and its ``n`` hottest dates, breaking ties by earliest date."""
    readings = valid_readings(load(spark, data_dir, "temperatures"))
    by_station_day = readings.groupBy(
        "station", col("reading_ts").cast("date").alias("reading_date")
    )
    with OutputFolder(spark, output).release() as release:
        daily_highs = release.write(
            by_station_day.agg(F.max("temperature_f").alias("high_f")), "daily_highs"
        )
        hottest = top_n_per_group(
            daily_highs, ["station"], [desc("high_f"), "reading_date"], n
        )
        return release.write(
            hottest.select("station", "place", "reading_date", "high_f"),
            "hottest_dates",
        )


def temperature_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature statistics with approximate quartiles, per station and overall (null ``station``)."""
    readings = valid_readings(load(spark, data_dir, "temperatures"))
    summary = describe_approx(readings, "temperature_f", ["station"], with_total=True)
    return summary.withColumnsRenamed(
        {"count": "n"} | {name: f"{name}_f" for name in ("mean", "std", "min", "max")}
    )


def temperature_type_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw values that fail type conversion in each column, with row and station counts."""
    raw_df = load(spark, data_dir, "temperatures").withColumns(
        {name: empty_to_null(name) for name in ("valid_at", "tmpf")}
    )
    checks = [
        converts("valid_at", parse_minute),
        converts("tmpf", parse_decimal, ignore_missing=True),
    ]
    failures = failure_cases(raw_df, checks, keep=["station"]).groupBy(
        "column_name", col("text_value").alias("raw_value")
    )
    return failures.agg(
        count("*").alias("n_rows"), count_distinct("station").alias("n_stations")
    )


def find_silences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the gaps longer than ``GAP_THRESHOLD`` between one station's consecutive readings.

    Only distinct timestamps (at most one per minute) are kept in memory, regardless of the number of readings.
    """
    times = np.array([], "datetime64[us]")
    for batch in batches:
        station = batch["station"].iat[0]
        times = np.union1d(times, batch["reading_ts"].to_numpy(times.dtype))
    is_gap = np.diff(times) > GAP_THRESHOLD
    gap_starts = times[:-1][is_gap]
    gap_ends = times[1:][is_gap]
    gap_minutes = (gap_ends - gap_starts) // np.timedelta64(1, "m")
    yield pd.DataFrame(
        {
            "station": station,
            "gap_start": gap_starts,
            "gap_end": gap_ends,
            "gap_minutes": gap_minutes,
        }
    )


def station_fan_out(
    spark: SparkSession,
    data_dir: str,
    func: Callable = find_silences,
    schema: StructType | str = GAP_SCHEMA,
    combiner: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Apply a Python function to each station's valid readings. The default finds gaps longer than a day.

    ``func`` receives every reading as ``station``, ``reading_ts`` and ``temperature_f``; see ``map_groups``.
    """
    return map_groups(
        valid_readings(load(spark, data_dir, "temperatures")),
        ["station"],
        func,
        schema,
        combiner,
    )
