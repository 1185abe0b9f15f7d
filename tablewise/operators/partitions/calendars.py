"""Calendars defined as Python values, and assignment of rows to their time windows.

A calendar is a series of ticks in local time. A window runs from one tick (inclusive) to the next (exclusive).
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    call_function,
    col,
    concat,
    date_add,
    dayofmonth,
    dayofweek,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    sort_array,
    transform,
    when,
)

from tablewise.functions.columns import all_of, any_of, search_sorted_right, literal
from tablewise.functions.times import micros_between, schedule_tick_to_utc, window_key
from tablewise.operators.joins import enrich_join
from tablewise.session import checkpoint

_REFERENCE_SUNDAY = datetime(1970, 1, 4)
_MICROSECOND = timedelta(microseconds=1)
_MAX_DAYS_PER_MONTH = (31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


@dataclass(frozen=True)
class TickRule:
    """A cron-style rule for local times that match every field. ``None`` matches any value; weekday 0 is Sunday."""

    minutes: Collection[int] | None = (0,)
    hours: Collection[int] | None = None
    days: Collection[int] | None = None
    months: Collection[int] | None = None
    weekdays: Collection[int] | None = None

    def __post_init__(self) -> None:
        valid_ranges = {
            "minutes": range(60),
            "hours": range(24),
            "days": range(1, 32),
            "months": range(1, 13),
            "weekdays": range(7),
        }
        for name, allowed in valid_ranges.items():
            values = getattr(self, name)
            if values is not None and not (values and set(values) <= set(allowed)):
                raise ValueError(
                    f"The {name} of a calendar must be some of {allowed[0]} to {allowed[-1]}."
                )
        if (
            self.days
            and self.months
            and min(self.days)
            > max(_MAX_DAYS_PER_MONTH[month - 1] for month in self.months)
        ):
            raise ValueError("None of these days occurs in these months.")

    @property
    def longest_pause(self) -> int:
        """An upper bound on the days between tick dates. 29 February can take 40 years to recur on a given weekday."""
        if self.days is None:
            return 7 if self.months is None else 366
        if self.weekdays is None:
            return 62 if self.months is None else 8 * 366
        return 40 * 366

    def applies_on(self, day: Column) -> Column:
        """Return whether the rule matches a local date."""
        fields = [
            (dayofmonth(day), self.days),
            (F.month(day), self.months),
            (dayofweek(day) - 1, self.weekdays),
        ]
        return all_of(
            field.isin(*values) for field, values in fields if values is not None
        )

    def times_on(self, day: Column) -> Column:
        """Return an array of the rule's local tick times on a local date."""
        offsets = [
            60 * hour + minute
            for hour in self.hours or range(24)
            for minute in self.minutes or range(60)
        ]
        minutes = expr(f"array({', '.join(map(str, offsets))})")
        times = transform(
            minutes,
            lambda offset: day.cast("timestamp_ntz") + make_dt_interval(mins=offset),
        )
        return when(self.applies_on(day), times).otherwise(array())


@dataclass(frozen=True)
class FixedIntervalTicks:
    """Ticks at a fixed interval, whose windows can be computed arithmetically. Window 0 starts at ``origin``."""

    origin: datetime
    length: timedelta

    def number_of(self, ts: Column) -> Column:
        """Return the index of the window that contains a timestamp."""
        elapsed = micros_between(literal(self.origin), ts)
        length = lit(self.length // _MICROSECOND)
        return call_function("div", elapsed - pmod(elapsed, length), length)

    def start_of(self, window_no: Column) -> Column:
        """Return the start time of the window at the given index."""
        return literal(self.origin) + lit(self.length) * window_no


@dataclass(frozen=True)
class Calendar:
    """The union of the ticks of one or more rules in a single time zone."""

    rules: tuple[TickRule, ...]
    zone: str = "UTC"

    def __post_init__(self) -> None:
        ZoneInfo(self.zone)
        if not self.rules:
            raise ValueError("A calendar needs at least one rule.")

    @classmethod
    def hourly(cls, minute: int = 0, zone: str = "UTC") -> Self:
        """Create a calendar that ticks every hour at the given minute."""
        return cls((TickRule((minute,)),), zone)

    @classmethod
    def daily(cls, hour: int = 0, minute: int = 0, zone: str = "UTC") -> Self:
        """Create a calendar that ticks every day at the given time."""
        return cls((TickRule((minute,), (hour,)),), zone)

    @classmethod
    def weekly(
        cls, weekday: int = 0, hour: int = 0, minute: int = 0, zone: str = "UTC"
    ) -> Self:
        """Create a calendar that ticks every week on the given weekday (Sunday by default)."""
        return cls((TickRule((minute,), (hour,), weekdays=(weekday,)),), zone)

    @classmethod
    def monthly(
        cls, day: int = 1, hour: int = 0, minute: int = 0, zone: str = "UTC"
    ) -> Self:
        """Create a calendar that ticks every month on the given day, skipping months without that day."""
        return cls((TickRule((minute,), (hour,), days=(day,)),), zone)

    @property
    def even_ticks(self) -> FixedIntervalTicks | None:
        """The fixed-interval form of an hourly, daily or weekly UTC calendar, or ``None`` for any other calendar."""
        rule = self.rules[0]
        if self.zone != "UTC" or len(self.rules) > 1 or rule.days or rule.months:
            return None
        match [
            values and list(values)
            for values in (rule.minutes, rule.hours, rule.weekdays)
        ]:
            case [[minute], None, None]:
                return FixedIntervalTicks(
                    _REFERENCE_SUNDAY + timedelta(minutes=minute), timedelta(hours=1)
                )
            case [[minute], [hour], None]:
                return FixedIntervalTicks(
                    _REFERENCE_SUNDAY + timedelta(hours=hour, minutes=minute),
                    timedelta(days=1),
                )
            case [[minute], [hour], [weekday]]:
                return FixedIntervalTicks(
                    _REFERENCE_SUNDAY + timedelta(weekday, hours=hour, minutes=minute),
                    timedelta(weeks=1),
                )
        return None

    def require_even_ticks(self) -> FixedIntervalTicks:
        """Return ``even_ticks``, raising ``ValueError`` if the calendar has no fixed-interval form."""
        if self.even_ticks is None:
            raise ValueError(
                "Only hourly, daily and weekly calendars in UTC have windows of a fixed length."
            )
        return self.even_ticks

    def key_of(self, start: Column) -> Column:
        """Return a window's partition key: its local date, plus its time if there can be multiple ticks per day."""
        times = {
            (h, m)
            for rule in self.rules
            for h in rule.hours or range(24)
            for m in rule.minutes or range(60)
        }
        return window_key(start, lit(self.zone), hourly=lit(len(times) > 1))

    def ticks_on(self, day: Column) -> Column:
        """Return an array of the calendar's UTC tick times on a local date."""

        def get_utc_ticks(rule: TickRule) -> Column:
            zone = lit(self.zone)
            is_hourly = lit(rule.hours is None)
            return transform(
                rule.times_on(day),
                lambda local_ts: schedule_tick_to_utc(local_ts, zone, is_hourly),
            )

        return array_compact(concat(*map(get_utc_ticks, self.rules)))


def assign_partitions(
    df: DataFrame, ts: str, calendar: Calendar, end_closed: bool = False
) -> DataFrame:
    """Add ``partition_key``, ``window_start`` and ``window_end`` for the window containing each row's UTC timestamp.

    With ``end_closed``, a timestamp exactly on a tick belongs to the earlier window. Irregular ticks are computed once
    per distinct day and joined by day, which allows an equi-join and avoids evaluating time zone rules per row.
    """
    lookup_ts = col(ts) - lit(_MICROSECOND) if end_closed else col(ts)
    if fixed := calendar.even_ticks:
        indexed = df.withColumn("_number", fixed.number_of(lookup_ts))
        start = fixed.start_of(col("_number"))
        end = fixed.start_of(col("_number") + 1)
    else:
        with_day = df.withColumn("_day", lookup_ts.cast("date"))
        ticks = checkpoint(
            _ticks_around(with_day.select("_day").dropna().distinct(), calendar)
        )
        indexed = enrich_join(with_day, ticks, ["_day"], "left")
        indexed = indexed.withColumn(
            "_number", search_sorted_right(col("_ticks"), lookup_ts)
        )
        start = get("_ticks", col("_number") - 1)
        end = get("_ticks", "_number")
    window_cols = {
        "partition_key": calendar.key_of(start),
        "window_start": start,
        "window_end": end,
    }
    return indexed.withColumns(window_cols).drop("_number", "_day", "_ticks")


def _ticks_around(days: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the sorted ``_ticks`` for each UTC ``_day``, including the nearest tick before and after that day."""
    day = col("_day")
    margin = 2 + min(rule.longest_pause for rule in calendar.rules)

    def get_tick_dates(start_offset: int, end_offset: int) -> Column:
        dates = sequence(date_add(day, start_offset), date_add(day, end_offset))
        return F.filter(
            dates, lambda date: any_of(rule.applies_on(date) for rule in calendar.rules)
        )

    # UTC offsets are under 24 hours, so local dates at least two days away never overlap the UTC day.
    local_days = array(
        array_max(get_tick_dates(-margin, -2)),
        day - 1,
        day,
        day + 1,
        array_min(get_tick_dates(2, margin)),
    )
    candidates = array_distinct(flatten(transform(local_days, calendar.ticks_on)))
    previous_tick = array_max(F.filter("_near", lambda tick: tick.cast("date") < day))
    day_ticks = sort_array(F.filter("_near", lambda tick: tick.cast("date") == day))
    next_tick = array_min(F.filter("_near", lambda tick: tick.cast("date") > day))
    ticks = concat(array(previous_tick), day_ticks, array(next_tick))
    return days.withColumn("_near", candidates).select("_day", ticks.alias("_ticks"))


def downstream_window_starts(
    ts: Column,
    calendar: Calendar,
    start: datetime,
    end: datetime,
    start_shift: int = 0,
    end_shift: int = 0,
) -> Column:
    """Return the start times of the downstream windows that read a timestamp, or null if there are none.

    The result is an array to explode and group by. Only windows fully within ``start`` to ``end`` are included.
    Window i reads windows i + ``start_shift`` through i + ``end_shift``, so shifts of -6 and 0 on a daily calendar
    give a trailing 7-day window.
    """
    fixed = calendar.require_even_ticks()
    first = greatest(
        fixed.number_of(ts) - end_shift, lit(-((fixed.origin - start) // fixed.length))
    )
    last = least(
        fixed.number_of(ts) - start_shift, lit((end - fixed.origin) // fixed.length - 1)
    )
    starts = sequence(fixed.start_of(first), fixed.start_of(last), lit(fixed.length))
    return when(ts.isNotNull() & (first <= last), starts)
