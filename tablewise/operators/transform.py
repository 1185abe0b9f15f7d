"""Transformations for cleaning and reshaping DataFrames."""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from tablewise.functions.columns import ColumnOrName, all_of, equals_all, within
from tablewise.functions.missing import finite_or_null, missing_to_null
from tablewise.functions.times import format_with_offset, from_zoned, parse_with_offset
from tablewise.operators.joins import enrich_join

# A word starts at an uppercase letter that precedes a lowercase letter, or that follows a lowercase letter or a digit.
_WORD_START = re.compile(r"(?<=.)(?=[A-Z][a-z])|(?<=[a-z0-9])(?=[A-Z])")


def select_where(
    df: DataFrame,
    columns: Sequence[str] = (),
    filters: Mapping[str, Any] | None = None,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Select ``columns`` (default: all) from the rows matching every equality filter, optionally sorted."""
    filtered_df = df.filter(equals_all(filters or {}))
    return (filtered_df.orderBy(*order_by) if order_by else filtered_df).select(
        *(columns or df.columns)
    )


def filter_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on columns that are expensive to parse.

    With ``where``, Spark would inline the parsing expressions into the filter and evaluate them twice. A generator
    that emits zero or one row is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def drop_missing(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all)."""
    return filter_parsed(
        df,
        all_of(missing_to_null(df, name).isNotNull() for name in columns or df.columns),
    )


def filter_between(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Keep rows where each given column is strictly within its range. Null and NaN never match."""
    return df.filter(
        all_of(
            within(col(name), low, high, strict=True)
            for name, (low, high) in ranges.items()
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.select(*[missing_to_null(df, name).alias(name) for name in df.columns])


def fill_and_cast(
    df: DataFrame, fill_value: float, dtypes: Mapping[str, str]
) -> DataFrame:
    """Replace null, NaN and infinite values with ``fill_value``, then cast. Integer casts truncate toward zero."""
    return df.withColumns(
        {
            name: coalesce(finite_or_null(name), lit(fill_value)).cast(dtype)
            for name, dtype in dtypes.items()
        }
    )


def stack_measures(
    df: DataFrame,
    id_columns: Sequence[str],
    labels: Mapping[str, str],
    label_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot measure columns in one scan, preserving nulls and duplicates. ``labels`` maps columns to row labels."""
    return df.unpivot(
        list(id_columns),
        [col(name).alias(label) for name, label in labels.items()],
        label_column,
        value_column,
    )


def derive_columns(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Add columns in order, so each expression can reference the preceding columns."""
    for name, expression in expressions.items():
        df = df.withColumn(name, expression)
    return df


def drop_columns(
    df: DataFrame, columns: Sequence[str], ignore_unknown: bool = False
) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, unknown names raise ``KeyError`` unless ``ignore_unknown`` is set."""
    unknown_columns = [name for name in columns if name not in df.columns]
    if unknown_columns and not ignore_unknown:
        raise KeyError(f"Cannot drop unknown columns {unknown_columns}.")
    return df.drop(*[name for name in columns if name not in unknown_columns])


def drop_labels(
    df: DataFrame, labels: DataFrame, ignore_unknown: bool = False
) -> DataFrame:
    """Drop rows matching a row of ``labels``. Unmatched labels raise ``KeyError`` unless ``ignore_unknown`` is set."""
    if not ignore_unknown:
        unknown_label = labels.join(
            df.select(*labels.columns).distinct(), labels.columns, "left_anti"
        ).first()
        if unknown_label is not None:
            raise KeyError(f"Cannot drop unknown label {unknown_label.asDict()}.")
    return enrich_join(df, labels, labels.columns, "left_anti").select(*df.columns)


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``HTTPResponseCode`` to ``http_response_code``."""
    return _WORD_START.sub("_", name).lower()


def rename_columns(
    df: DataFrame, rename_func: Callable[[str], str] = snake_case
) -> DataFrame:
    """Rename every column with a function such as ``snake_case``, ``str.upper`` or ``str.lower``."""
    return df.toDF(*[rename_func(name) for name in df.columns])


def timestamps_to_text(df: DataFrame) -> DataFrame:
    """Format every timestamp column as a string with a UTC offset. Timezone-naive values are treated as UTC."""
    utc_converters = {"timestamp_ntz": col, "timestamp": from_zoned}
    return df.withColumns(
        {
            name: format_with_offset(utc_converters[dtype](name))
            for name, dtype in df.dtypes
            if dtype in utc_converters
        }
    )


def timestamps_from_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` into timezone-naive UTC timestamps. This is the inverse of ``timestamps_to_text``."""
    return df.withColumns({name: parse_with_offset(name) for name in columns})
