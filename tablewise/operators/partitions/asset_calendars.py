"""Partition calendars defined by columns, so that a single job can apply a different calendar to each asset.

An asset's ticks are local times in ``tz_name``: hourly at ``minute_offset``, or at ``hour_offset:minute_offset``
daily, weekly on weekday ``day_offset`` (0 is Sunday), or monthly on day ``day_offset`` (skipping months without that
day). The first window starts at the first tick on or after ``start_date``. Only completed windows exist, with
``end_offset`` adding or removing windows at the end.

A calendar's ticks are stored in one array, whose length is bounded by the hours in its time span regardless of data
size. Many assets share a calendar, so callers compute ticks for distinct calendars only.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    expr,
    greatest,
    lit,
    transform,
    when,
)

from tablewise.functions.columns import literal
from tablewise.functions.times import schedule_tick_to_utc, to_utc, window_key

# An asset's calendar columns as a struct, with defaults applied. All assets without a grain share the same value.
CALENDAR_EXPR = """IF(
    grain IS NULL,
    struct(grain, NULL AS start_date, 0 AS minute, 0 AS hour, 0 AS day, 0 AS end_offset, 'UTC' AS zone),
    struct(
        grain,
        start_date,
        coalesce(minute_offset, 0) AS minute,
        coalesce(hour_offset, 0) AS hour,
        coalesce(day_offset, IF(grain = 'monthly', 1, 0)) AS day,
        coalesce(end_offset, 0) AS end_offset,
        coalesce(tz_name, 'UTC') AS zone
    )
)"""

# Step offsets from the start date to beyond the as-of time. A step may produce no tick (in a DST gap, or in a month
# without the scheduled day), so allow two steps for each padding tick.
_STEPS = """sequence(
    -2 * _spare - 3,
    2 * _spare + 3 + CAST((datediff(greatest(date(_now), _own.start_date), _own.start_date) + 2) * CASE _own.grain
        WHEN 'hourly' THEN 24 WHEN 'daily' THEN 1 WHEN 'weekly' THEN 1 / 7 WHEN 'monthly' THEN 1 / 28 END AS INT)
)"""

_LOCAL_TICKS = f"""filter(
    transform({_STEPS}, step -> CAST(
        CASE _own.grain
            WHEN 'hourly' THEN _own.start_date
            WHEN 'daily' THEN _own.start_date + step
            WHEN 'weekly' THEN _own.start_date + (7 * step + _own.day + 1 - dayofweek(_own.start_date))
            ELSE add_months(trunc(_own.start_date, 'month'), step) + (_own.day - 1)
        END AS TIMESTAMP_NTZ
    ) + make_dt_interval(0, IF(_own.grain = 'hourly', step, _own.hour), _own.minute)),
    tick -> _own.grain != 'monthly' OR day(tick) = _own.day
)"""

_N_WINDOWS = """CASE
    WHEN _own.grain IS NULL THEN 1
    WHEN ticks IS NULL THEN 0
    ELSE greatest(greatest(array_size(filter(ticks, tick -> tick <= _now)) - first_tick - 1, 0) + _own.end_offset, 0)
END"""


def with_ticks(
    df: DataFrame, calendar_column: str, as_of: datetime, margin: Column | int = 0
) -> DataFrame:
    """Add the UTC ``ticks`` of a calendar struct, the index of its ``first_tick``, and its ``n_windows`` at ``as_of``.

    The array extends at least ``margin`` ticks beyond the existing windows on both sides. A calendar without a grain
    has no ticks and one window with null bounds and key. A calendar without a start date has no ticks or windows.
    """
    calendar = col("_own")
    padding = greatest(col(calendar_column)["end_offset"], lit(0)) + margin
    ticks = transform(
        expr(_LOCAL_TICKS),
        lambda local_tick: schedule_tick_to_utc(
            local_tick, calendar["zone"], calendar["grain"] == "hourly"
        ),
    )
    start_utc = to_utc(calendar["start_date"].cast("timestamp_ntz"), calendar["zone"])
    return (
        df.withColumns(
            {"_own": col(calendar_column), "_now": literal(as_of), "_spare": padding}
        )
        .withColumns(
            {"ticks": array_distinct(array_compact(ticks)), "_opening": start_utc}
        )
        .withColumn(
            "first_tick", expr("array_size(filter(ticks, tick -> tick < _opening))")
        )
        .withColumn("n_windows", expr(_N_WINDOWS))
        .drop("_own", "_now", "_spare", "_opening")
    )


def window_starts(shift: Column | int = 0) -> Column:
    """Return an array of the existing windows' start times, offset by ``shift`` ticks. Requires ``with_ticks``."""
    return F.slice("ticks", col("first_tick") + 1 + shift, "n_windows")


def window_keys(calendar_column: str) -> Column:
    """Return an array of the existing windows' partition keys. Requires ``with_ticks``."""
    calendar = col(calendar_column)
    keys = transform(
        window_starts(),
        lambda start: window_key(
            start, calendar["zone"], calendar["grain"] == "hourly"
        ),
    )
    return when(calendar["grain"].isNull(), array(lit(None))).otherwise(keys)
