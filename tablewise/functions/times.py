"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_format``, ``date_trunc`` and ``timestampdiff`` first convert these values to the session time zone, which shifts
any that fall in a daylight saving time (DST) gap. The functions here are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    call_function,
    concat,
    contains,
    convert_timezone,
    expr,
    left,
    lit,
    lpad,
    make_dt_interval,
    pmod,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    substring,
    timestamp_micros,
    transform,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

from tablewise.functions.columns import ColumnOrName, as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Options that preserve microsecond precision in text-based formats.
MICROSECOND_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Spark datetime pattern letters for time-of-day and time zone fields.
_TIME_PATTERN_LETTERS = "aBhHkKmsS"
_ZONE_PATTERN_LETTERS = "OvVxXzZ"
_QUOTED_LITERAL_PATTERN = "'[^']*'?"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function("div", as_column(end) - as_column(start), expr(_MICROSECOND))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of minutes from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def epoch_micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), ts)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of ``epoch_micros``."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def to_zoned(utc: ColumnOrName) -> Column:
    """Convert a naive UTC timestamp to Spark's timezone-aware ``TIMESTAMP``, which watermarks require."""
    return timestamp_micros(epoch_micros(utc))


def from_zoned(ts: ColumnOrName) -> Column:
    """Convert a timezone-aware ``TIMESTAMP`` to a naive UTC timestamp. Inverse of ``to_zoned``."""
    return from_epoch_micros(unix_micros(ts))


def truncate_to_week(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(as_column(ts).cast("date"), "week")


def to_local(utc: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return convert_timezone(lit("UTC"), zone, utc)


def to_utc(local: Column, zone: Column) -> Column:
    """Convert local time to UTC. Ambiguous times use the earlier instant; nonexistent ones advance by the DST gap."""
    return convert_timezone(zone, lit("UTC"), local)


def schedule_tick_to_utc(local: Column, zone: Column, hourly: Column) -> Column:
    """Convert a schedule tick from local time to UTC, handling DST transitions.

    An ambiguous time resolves to the later instant and a nonexistent time to the end of the gap. Hourly ticks instead
    use the earlier instant, so that a repeated hour stays a single window, and are null for nonexistent times.
    """
    day = expr("INTERVAL 1 DAY")
    earlier = to_utc(local, zone)
    later = to_utc(local + day, zone) - day
    resolved_local = to_local(earlier, zone)
    gap_minutes = sequence(lit(0), minutes_between(local, resolved_local).cast("int"))
    gap_candidates = transform(
        gap_minutes, lambda minutes: earlier - make_dt_interval(mins=minutes)
    )
    return (
        when(zone == "UTC", local)
        .when(hourly, when(resolved_local == local, earlier))
        .when(to_local(later, zone) == local, later)
        .when(resolved_local == local, earlier)
        .otherwise(
            array_min(
                F.filter(gap_candidates, lambda utc: to_local(utc, zone) >= local)
            )
        )
    )


def last_daily_tick(as_of: Column, hour: Column, zone: Column) -> Column:
    """Return the latest tick at or before ``as_of`` for a schedule that runs daily at the given local hour."""
    today = to_local(as_of, zone).cast("date").cast("timestamp_ntz")
    local_ticks = transform(
        expr("array(-2, -1, 0)"), lambda days: today + make_dt_interval(days, hour)
    )
    utc_ticks = transform(
        local_ticks, lambda tick: schedule_tick_to_utc(tick, zone, hourly=lit(False))
    )
    return array_max(F.filter(utc_ticks, lambda tick: tick <= as_of))


def window_key(start: Column, zone: Column, hourly: Column) -> Column:
    """Format a time window's local start as its key: ``yyyy-MM-dd-HH:mm`` if hourly, otherwise ``yyyy-MM-dd``."""
    local = when(zone == "UTC", start).otherwise(to_local(start, zone))
    return replace(
        left(local.cast("string"), when(hourly, 16).otherwise(10)), lit(" "), lit("-")
    )


def format_local(local: Column, pattern: Column) -> Column:
    """Format a local time with a per-row Spark datetime pattern. Zone fields and optional sections raise an error.

    Spark formats in the session time zone, where the value may fall in a DST gap. To avoid this, time fields are
    formatted on a reference date with no DST transition, and date fields are formatted at noon.
    """
    midnight = local.cast("date").cast("timestamp_ntz")
    time_of_day = expr("TIMESTAMP_NTZ '1970-01-20'") + (local - midnight)
    noon = midnight + expr("INTERVAL 12 HOURS")

    def format_segment(segment: Column) -> Column:
        ts = when(
            contains(lit(_TIME_PATTERN_LETTERS), segment.substr(1, 1)), time_of_day
        ).otherwise(noon)
        return call_function("date_format", ts, segment)

    segments = regexp_extract_all(
        pattern,
        lit(
            f"[{_TIME_PATTERN_LETTERS}]+|(?:{_QUOTED_LITERAL_PATTERN}|[^'{_TIME_PATTERN_LETTERS}])+"
        ),
        0,
    )
    is_unsupported = regexp_replace(pattern, _QUOTED_LITERAL_PATTERN, "").rlike(
        rf"[{_ZONE_PATTERN_LETTERS}\[\]]"
    )
    error = raise_error(
        concat(lit("A local time has no zone and no optional section: "), pattern)
    )
    return when(is_unsupported, error).when(
        local.isNotNull(), array_join(transform(segments, format_segment), "")
    )


def format_with_offset(utc: ColumnOrName) -> Column:
    """Format a UTC timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS +0000``."""
    seconds = substring(as_column(utc).cast("string"), 1, 19)
    fraction = lpad(pmod(epoch_micros(utc), lit(1_000_000)).cast("string"), 6, "0")
    return concat(seconds, lit("."), fraction, lit(" +0000"))


def parse_with_offset(text: ColumnOrName) -> Column:
    """Parse a string in the ``format_with_offset`` format, with any offset, to UTC. Returns null for other input."""
    return from_zoned(try_to_timestamp(text, lit("yyyy-MM-dd HH:mm:ss.SSSSSS xx")))
