"""Parse raw weather data into typed readings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tablewise.functions.missing import empty_to_null
from tablewise.functions.text import parse_decimal, parse_minute
from tablewise.operators.transform import drop_missing
from tablewise.sources.slices import RangeDimension, read_slice

# Date range covered by the bundled readings.
FIRST_DAY = date(2024, 3, 1)
LAST_DAY = date(2024, 4, 14)


def parse_readings(temperatures: DataFrame) -> DataFrame:
    """Parse each row into ``station``, ``reading_ts`` and ``temperature_f``. Unparseable values become null."""
    return temperatures.select(
        empty_to_null("station").alias("station"),
        parse_minute("valid_at").alias("reading_ts"),
        parse_decimal("tmpf").alias("temperature_f"),
    )


def valid_readings(temperatures: DataFrame) -> DataFrame:
    """Parse readings and drop those with a missing station, timestamp or temperature."""
    return drop_missing(parse_readings(temperatures))


def readings_between(temperatures: DataFrame, first: date, last: date) -> DataFrame:
    """Return the valid readings from ``first`` through ``last``.

    Well-formed timestamps sort lexicographically, so the date filter can be pushed down to the scan.
    """
    date_range = RangeDimension(
        "valid_at", first.isoformat(), (last + timedelta(1)).isoformat()
    )
    return valid_readings(read_slice(temperatures, [date_range]))
