"""Irregular calendars defined as columns, so each asset or policy in a table can have its own.

A *schedule* is a ``SCHEDULE`` struct: the union of a set of rules in a time zone. A rule ticks at the local times that
match all of its fields, where a null field matches any value and weekday 0 is Sunday. ``hourly`` controls how ticks
behave across daylight saving time transitions; see ``schedule_tick_to_utc``.

A *calendar* is a ``CALENDAR_SCHEMA`` struct. Its first window starts at the first tick on or after ``start_date``. The
existing windows are the completed ones plus ``end_offset`` more, excluding any that end after local midnight at the
start of ``end_date``. A negative ``end_offset`` then drops trailing windows. A window's key is its local start time
formatted with ``key_format``.

Ticks are computed once per distinct schedule, as an array that grows only with the schedule's time span.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    coalesce,
    col,
    date_add,
    date_sub,
    dayofmonth,
    dayofweek,
    explode,
    flatten,
    greatest,
    least,
    lit,
    make_dt_interval,
    month,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tablewise.functions.columns import all_of, search_sorted_right, literal
from tablewise.functions.times import (
    format_local,
    schedule_tick_to_utc,
    to_local,
    to_utc,
)
from tablewise.operators.joins import enrich_join
from tablewise.operators.layout import spread_out
from tablewise.session import checkpoint

RULE_SCHEMA = """struct<minutes: array<int>, hours: array<int>, days: array<int>, months: array<int>, weekdays: array<int>,
    hourly: boolean>"""
SCHEDULE = f"struct<rules: array<{RULE_SCHEMA}>, zone: string>"
CALENDAR_SCHEMA = f"struct<schedule: {SCHEDULE}, start_date: date, end_date: date, end_offset: int, key_format: string>"

_Values = Column | Collection[int] | None


def build_rule(
    minutes: _Values = (0,),
    hours: _Values = None,
    days: _Values = None,
    months: _Values = None,
    weekdays: _Values = None,
    hourly: bool | None = None,
) -> Column:
    """Build a rule from Python collections or array columns. ``hourly`` defaults to true when ``hours`` is null."""
    fields = (minutes, hours, days, months, weekdays)
    field_cols = [
        lit(values if values is None or isinstance(values, Column) else list(values))
        for values in fields
    ]
    return struct(
        *field_cols, field_cols[1].isNull() if hourly is None else lit(hourly)
    ).cast(RULE_SCHEMA)


def build_schedule(rules: Column, zone: Column) -> Column:
    """Build a schedule from an array of rules. A null time zone defaults to UTC."""
    return struct(rules, coalesce(zone, lit("UTC"))).cast(SCHEDULE)


def build_calendar(
    schedule: Column,
    start_date: Column,
    key_format: Column,
    end_date: Column | None = None,
    end_offset: Column | int = 0,
) -> Column:
    """Build a calendar struct. ``key_format`` is a pattern for ``format_local``."""
    offset = coalesce(lit(end_offset), lit(0))
    return struct(schedule, start_date, lit(end_date), offset, key_format).cast(
        CALENDAR_SCHEMA
    )


def ticks_between(schedule: Column, first_day: Column, last_day: Column) -> Column:
    """Return a schedule's sorted, distinct UTC tick times over an inclusive range of local dates."""

    def get_utc_ticks(rule: Column) -> Column:
        def matches_date(day: Column) -> Column:
            fields = {
                "days": dayofmonth(day),
                "months": month(day),
                "weekdays": dayofweek(day) - 1,
            }
            return all_of(
                rule[name].isNull() | array_contains(rule[name], field)
                for name, field in fields.items()
            )

        def expand_day(day: Column) -> Column:
            def expand_hour(hour: Column) -> Column:
                minutes = coalesce(rule["minutes"], sequence(lit(0), lit(59)))
                hour_start = day.cast("timestamp_ntz") + make_dt_interval(hours=hour)
                return transform(
                    minutes, lambda minute: hour_start + make_dt_interval(mins=minute)
                )

            return flatten(
                transform(
                    coalesce(rule["hours"], sequence(lit(0), lit(23))), expand_hour
                )
            )

        local_times = flatten(
            transform(F.filter(sequence(first_day, last_day), matches_date), expand_day)
        )
        return transform(
            local_times,
            lambda ts: schedule_tick_to_utc(ts, schedule["zone"], rule["hourly"]),
        )

    return sort_array(
        array_distinct(
            array_compact(flatten(transform(schedule["rules"], get_utc_ticks)))
        )
    )


def with_calendar_ticks(
    df: DataFrame, calendar_col: str, as_of: datetime, margin: Column | int = 0
) -> DataFrame:
    """Add a calendar's UTC ``ticks``, the index of its ``first_tick``, and its ``n_windows`` at ``as_of``.

    The array extends at least ``margin`` ticks beyond the existing windows on both sides. It is empty if the calendar
    has no start date.
    """
    calendar = col(calendar_col)
    ticks = col("ticks")
    as_of_ts = literal(as_of)
    schedule = calendar["schedule"]
    start_date = calendar["start_date"]
    positive_offset = greatest(calendar["end_offset"], lit(0))
    negative_offset = least(calendar["end_offset"], lit(0))
    padding_days = array_min(transform(schedule["rules"], _max_gap_days)) * (
        positive_offset + margin + 3
    )
    last_day = date_add(greatest(as_of_ts.cast("date"), start_date), padding_days)
    start_ts, end_ts = (
        to_utc(day.cast("timestamp_ntz"), schedule["zone"])
        for day in (start_date, calendar["end_date"])
    )

    def count_completed(ts: Column) -> Column:
        return when(
            ts.isNotNull(),
            greatest(search_sorted_right(ticks, ts) - col("first_tick") - 1, lit(0)),
        )

    n_windows = (
        least(
            count_completed(as_of_ts) + positive_offset,
            count_completed(end_ts),
            size(ticks) - col("first_tick") - 1,
        )
        + negative_offset
    )
    all_ticks = ticks_between(schedule, date_sub(start_date, padding_days), last_day)
    return (
        df.withColumn("ticks", coalesce(all_ticks, array()))
        .withColumn("first_tick", size(F.filter(ticks, lambda tick: tick < start_ts)))
        .withColumn("n_windows", greatest(n_windows, lit(0)))
    )


def _max_gap_days(rule: Column) -> Column:
    """Return an upper bound on the days between tick dates. 29 February can take 40 years to repeat a weekday."""
    any_day, any_month, any_weekday = (
        rule[name].isNull() for name in ("days", "months", "weekdays")
    )
    return (
        when(any_day, when(~any_month, 366).when(any_weekday, 1).otherwise(7))
        .when(any_weekday, when(any_month, 62).otherwise(8 * 366))
        .otherwise(40 * 366)
    )


def scheduled_windows(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the existing windows of each asset's ``calendar``, with ``ordinal``, ``partition_key`` and UTC bounds."""
    calendars = spread_out(assets.select("calendar").distinct(), ["calendar"])
    calendar_ticks = checkpoint(with_calendar_ticks(calendars, "calendar", as_of))
    starts, ends = (
        F.slice("ticks", col("first_tick") + offset, "n_windows") for offset in (1, 2)
    )

    def build_window(start: Column, end: Column) -> Column:
        key = format_local(
            to_local(start, col("calendar.schedule.zone")), col("calendar.key_format")
        )
        return struct(
            key.alias("partition_key"),
            start.alias("window_start"),
            end.alias("window_end"),
        )

    windows = checkpoint(
        calendar_ticks.select(
            "calendar", zip_with(starts, ends, build_window).alias("windows")
        )
    )
    asset_windows = enrich_join(
        spread_out(assets.select("asset_key", "calendar"), ["asset_key"]),
        windows,
        ["calendar"],
    )
    return asset_windows.select("asset_key", posexplode("windows")).selectExpr(
        "asset_key", "pos AS ordinal", "col.*"
    )


def scheduled_times(
    df: DataFrame, since: datetime, until: datetime, output_col: str
) -> DataFrame:
    """Explode each row's ``schedule`` ticks from ``since`` through ``until`` (inclusive) into ``output_col``."""
    ticks = ticks_between(col("schedule"), lit(since.date()) - 2, lit(until.date()) + 2)
    ticks_in_range = F.filter(
        ticks, lambda tick: tick.between(literal(since), literal(until))
    )
    times = checkpoint(
        spread_out(df.select("schedule").distinct(), ["schedule"]).withColumn(
            output_col, ticks_in_range
        )
    )
    return enrich_join(spread_out(df, df.columns), times, ["schedule"]).withColumn(
        output_col, explode(output_col)
    )
