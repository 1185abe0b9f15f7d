"""Data quality checks on column values. A suite runs in a single scan and always reports every check.

A value is missing if it is null or NaN. Each check specifies whether missing values pass.
"""

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tablewise.functions.columns import any_of, is_true, literal, within
from tablewise.functions.missing import missing_to_null

_COMPARISONS = {
    "eq": operator.eq,
    "ne": operator.ne,
    "lt": operator.lt,
    "le": operator.le,
    "gt": operator.gt,
    "ge": operator.ge,
}


class ValidationError(ValueError):
    """Raised when a table fails required checks."""


@dataclass(frozen=True)
class Check:
    """A named constraint on a column."""

    name: str
    column: str

    def named(self, name: str) -> Self:
        """Return a copy of this check with a new name."""
        return replace(self, name=name)

    def n_failed(self, df: DataFrame) -> Column:
        """Return an aggregate expression that counts the failing rows of ``df``."""
        raise NotImplementedError


@dataclass(frozen=True)
class ValueCheck(Check):
    """A constraint evaluated independently for each value."""

    accepts: Callable[[Column], Column]
    ignore_missing: bool

    def fails(self, df: DataFrame) -> Column:
        """Return a boolean column that flags the failing rows of ``df``."""
        value = missing_to_null(df, self.column)
        return when(value.isNull(), not self.ignore_missing).otherwise(
            ~is_true(self.accepts(value))
        )

    def n_failed(self, df: DataFrame) -> Column:
        return count_if(self.fails(df))


@dataclass(frozen=True)
class UniqueCheck(Check):
    """A uniqueness constraint within each group defined by the ``scope`` columns."""

    scope: Sequence[str]
    ignore_missing: bool

    def n_failed(self, df: DataFrame) -> Column:
        value = missing_to_null(df, self.column)
        is_included = value.isNotNull() if self.ignore_missing else lit(True)
        return count_if(is_included) - count_distinct(
            when(is_included, struct(*self.scope, value))
        )


def not_null(column: str) -> ValueCheck:
    """Check that no value is missing."""
    return ValueCheck("not_null", column, lambda value: lit(True), ignore_missing=False)


def unique(
    column: str, scope: Sequence[str] = (), ignore_missing: bool = False
) -> UniqueCheck:
    """Check for duplicates: each occurrence after the first fails. Missing values compare equal unless ignored."""
    return UniqueCheck("unique", column, scope, ignore_missing)


def in_set(
    column: str, allowed: Collection, ignore_missing: bool = False
) -> ValueCheck:
    """Check that values are in the allowed set. Missing values fail unless ignored."""
    return ValueCheck(
        "in_set",
        column,
        lambda value: value.isin(*map(literal, allowed)),
        ignore_missing,
    )


def in_range(
    column: str, low: Any = None, high: Any = None, ignore_missing: bool = False
) -> ValueCheck:
    """Check that numeric or temporal values are within inclusive bounds. Missing values fail unless ignored."""
    return ValueCheck(
        "in_range", column, lambda value: within(value, low, high), ignore_missing
    )


def compares(column: str, comparison: str, other: Any) -> ValueCheck:
    """Check values against ``other`` using ``eq``, ``ne``, ``lt``, ``le``, ``gt`` or ``ge``. Missing values pass."""
    compare = _COMPARISONS[comparison]
    return ValueCheck(
        comparison,
        column,
        lambda value: compare(value, literal(other)),
        ignore_missing=True,
    )


def starts_with(column: str, prefixes: Collection[str]) -> ValueCheck:
    """Check that strings start with one of the prefixes. Missing values pass."""
    return ValueCheck(
        "starts_with",
        column,
        lambda text: any_of(map(text.startswith, prefixes)),
        ignore_missing=True,
    )


def converts(
    column: str,
    type_or_parser: str | Callable[[Column], Column],
    ignore_missing: bool = False,
) -> ValueCheck:
    """Check that raw strings can be cast or parsed to a non-null value. Missing values fail unless ignored."""
    parse = (
        (lambda text: text.try_cast(type_or_parser))
        if isinstance(type_or_parser, str)
        else type_or_parser
    )
    return ValueCheck(
        "converts", column, lambda text: parse(text).isNotNull(), ignore_missing
    )


def satisfies(
    column: str, predicate: Callable[[Any], bool], ignore_missing: bool = True
) -> ValueCheck:
    """Check values with a Python predicate, which runs in an Arrow UDF and is never called on a missing value."""

    def apply_predicate(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                value is not None and bool(predicate(value))
                for value in values.to_pylist()
            ],
            pa.bool_(),
        )

    return ValueCheck(
        "custom",
        column,
        lambda value: arrow_udf(apply_predicate, "boolean")(value),
        ignore_missing,
    )


def outcome(
    name: str,
    column: str,
    n_failed: Column | int | None = None,
    passed: Column | bool | None = None,
) -> Column:
    """Build the result struct for one check. Unless ``passed`` is given, the check passes if ``n_failed`` is 0."""
    failure_count = lit(n_failed).cast("bigint")
    has_passed = failure_count == 0 if passed is None else lit(passed)
    return struct(
        lit(name).alias("check_name"),
        lit(column).alias("column_name"),
        failure_count.alias("n_failed"),
        has_passed.alias("passed"),
    )


def report(df: DataFrame, outcomes: Sequence[Column]) -> DataFrame:
    """Evaluate the outcomes in one aggregation: ``check_name``, ``column_name``, ``n_failed`` and ``passed``."""
    return df.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return a ``report`` with one row per check."""
    return report(
        df, [outcome(check.name, check.column, check.n_failed(df)) for check in checks]
    )


def require_passed(report_df: DataFrame) -> None:
    """Raise a ``ValidationError`` listing the failed checks in a ``report``, if there are any."""
    failed_checks = [
        f"{row.check_name} of {row.column_name}"
        for row in report_df.filter("NOT passed").collect()
    ]
    if failed_checks:
        raise ValidationError(f"Failed checks: {', '.join(failed_checks)}.")


def failure_cases(
    df: DataFrame, checks: Sequence[ValueCheck], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and failed check, with ``keep`` columns and ``number_value`` or ``text_value``."""

    def build_failure_case(check: ValueCheck) -> Column:
        value = col(check.column)
        null_value = lit(None)
        is_numeric = isinstance(df.schema[check.column].dataType, NumericType)
        details = struct(
            lit(check.name).alias("check_name"),
            lit(check.column).alias("column_name"),
            (value if is_numeric else null_value).cast("double").alias("number_value"),
            (null_value if is_numeric else value).cast("string").alias("text_value"),
        )
        return when(check.fails(df), details)

    failures_df = df.select(
        *keep, explode(array(*map(build_failure_case, checks))).alias("_case")
    ).filter("_case IS NOT NULL")
    return failures_df.select(
        "_case.check_name",
        "_case.column_name",
        *keep,
        "_case.number_value",
        "_case.text_value",
    )
