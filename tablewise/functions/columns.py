"""General-purpose helpers for building column expressions."""

import operator
import re
from collections.abc import Collection, Iterable, Mapping
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    expr,
    get,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as nested field access."""
    return col("`" + name.replace("`", "``") + "`")


def literal(value: Any) -> Column:
    """Like ``lit``, but convert a naive datetime to ``TIMESTAMP_NTZ`` instead of applying the system time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
    return lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it keeps rows where it evaluates to null."""
    return coalesce(condition, lit(False))


def equals_all(expected_values: Mapping[str, Any]) -> Column:
    """Check that each named column equals its expected value. The comparison is not null-safe."""
    return all_of(
        col(name) == literal(value) for name, value in expected_values.items()
    )


def matches_allowed_values(allowed: Mapping[str, Collection | None]) -> Column:
    """Check that each named column has an allowed value. ``None`` allows any value; an empty collection allows none."""
    return all_of(
        col(name).isin(list(values))
        for name, values in allowed.items()
        if values is not None
    )


def within(
    value: Column, low: Any = None, high: Any = None, strict: bool = False
) -> Column:
    """Check that the value is between two optional bounds, which are inclusive unless ``strict`` is set."""
    comparisons = (operator.gt, operator.lt) if strict else (operator.ge, operator.le)
    return all_of(
        op(value, literal(bound))
        for op, bound in zip(comparisons, (low, high))
        if bound is not None
    )


def row_hash(df: DataFrame) -> Column:
    """Hash each row for use as a tiebreaker. Excludes maps and variants, which Spark cannot hash."""
    return xxhash64(
        *[
            named(name)
            for name, dtype in df.dtypes
            if not re.search(r"map<|variant(?![^<>,]*:)", dtype)
        ]
    )


def search_sorted_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    bits = sequence(ceil(log2(array_size(sorted_array) + 1)).cast("int"), lit(0))

    def search_step(position: Column, bit: Column) -> Column:
        candidate = position + call_function("shiftleft", lit(1), bit)
        return when(
            try_element_at(sorted_array, candidate) <= value, candidate
        ).otherwise(position)

    return aggregate(bits, lit(0), search_step)


def array_indices_of(items: ColumnOrName, values: ColumnOrName) -> Column:
    """Return the zero-based index of each value in ``items``, or null if absent. ``items`` must be distinct.

    Sorts the items once to avoid the linear scan that ``array_position`` would perform for every value.
    """

    def make_entry(item: Column, position: Column) -> Column:
        return struct(item.alias("item"), position.alias("position"))

    def look_up_all(index: Column) -> Column:
        candidates = transform(
            values,
            lambda value: get(
                index, search_sorted_right(index, make_entry(value, lit(-1)))
            ),
        )
        return zip_with(
            values,
            candidates,
            lambda value, entry: when(entry["item"] == value, entry["position"]),
        )

    return transform(array(sort_array(transform(items, make_entry))), look_up_all)[0]
