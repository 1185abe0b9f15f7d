"""Strict string parsing. Whitespace is not trimmed, and invalid input returns null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, rtrim, translate, when

from tablewise.functions.columns import ColumnOrName, any_of, as_column

_UNSIGNED_DECIMAL = r"[0-9]+(\.[0-9]+)?"


def fully_matches(text: ColumnOrName, pattern: str) -> Column:
    """Check that the entire string matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _cast_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(fully_matches(text, pattern), as_column(text).try_cast(data_type))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return _cast_matching(text, "-?[0-9]+", "bigint")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as ``-12.50`` as a double. Exponents, commas and ``NaN`` are rejected."""
    return _cast_matching(text, f"-?{_UNSIGNED_DECIMAL}", "double")


def parse_minute(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm`` as ``TIMESTAMP_NTZ``."""
    return _cast_matching(
        text, "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", "timestamp_ntz"
    )


def parse_percent(text: ColumnOrName) -> Column:
    """Parse the numeric part of a percentage such as ``+1.20%``. The Unicode minus sign is also accepted."""
    number = translate(rtrim(text, lit("%")), "\N{MINUS SIGN}", "-")
    return _cast_matching(number, f"[+-]?{_UNSIGNED_DECIMAL}", "double")


def has_any_path_prefix(key: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check if a slash-separated key starts with any prefix, by whole segment: ``a`` matches ``a/b``, not ``ab``."""
    key = as_column(key)
    return any_of((key == prefix) | key.startswith(f"{prefix}/") for prefix in prefixes)
