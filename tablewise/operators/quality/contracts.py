"""Data contracts that define a table's expected schema, value constraints and row count."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablewise.operators.quality.checks import (
    ValidationError,
    in_range,
    in_set,
    outcome,
    report,
    require_passed,
    unique,
)

TYPE_FAMILIES = {
    "any": (DataType,),
    "boolean": (BooleanType,),
    "numeric": (NumericType,),
    "integer": (IntegralType,),
    "float": (FloatType, DoubleType),
    "datetime": (TimestampNTZType, TimestampType),
    "zoned_datetime": (TimestampType,),
    "string": (StringType,),
}
WHOLE_TABLE = "*"


@dataclass(frozen=True)
class ColumnContract:
    """A column's type family and value constraints. An ``allowed`` set makes it categorical; bounds are inclusive."""

    name: str
    family: str = "any"
    required: bool = True
    nullable: bool = False
    is_unique: bool = False
    low: Any = None
    high: Any = None
    allowed: Collection | None = None

    def __post_init__(self) -> None:
        if self.family not in TYPE_FAMILIES:
            raise ValueError(
                f"Unknown type family {self.family!r}; use one of {sorted(TYPE_FAMILIES)}."
            )


@dataclass(frozen=True)
class TableContract:
    """A table's expected columns, in order, and an optional expected row count with a tolerance."""

    columns: Sequence[ColumnContract]
    row_count: int | None = None
    row_tolerance: int = 0
    layout_checks: Collection[str] = (
        "no_extra_columns",
        "exact_columns",
        "exact_order",
    )

    def validate(self, df: DataFrame) -> DataFrame:
        """Return a report of every check in the contract, using the schema and a single scan."""
        column_outcomes = [
            result for column in self.columns for result in _column_outcomes(df, column)
        ]
        return report(df, [*column_outcomes, *self._table_outcomes(df)])

    def enforce(self, df: DataFrame) -> None:
        """Raise a ``ValidationError`` unless the table passes every check."""
        require_passed(self.validate(df))

    def _table_outcomes(self, df: DataFrame) -> Iterator[Column]:
        if self.row_count is not None:
            yield outcome(
                "row_count",
                WHOLE_TABLE,
                passed=F.abs(count("*") - self.row_count) <= self.row_tolerance,
            )
        expected_cols = [column.name for column in self.columns]
        layout_results = {
            "no_extra_columns": {"n_failed": len(set(df.columns) - set(expected_cols))},
            "exact_columns": {"n_failed": len(set(df.columns) ^ set(expected_cols))},
            "exact_order": {"passed": df.columns == expected_cols},
        }
        for name in self.layout_checks:
            yield outcome(name, WHOLE_TABLE, **layout_results[name])


def _column_outcomes(df: DataFrame, contract: ColumnContract) -> Iterator[Column]:
    name = contract.name
    yield outcome("exists", name, passed=name in df.columns or not contract.required)
    if name not in df.columns:
        return
    type_matches = isinstance(df.schema[name].dataType, TYPE_FAMILIES[contract.family])
    yield outcome("dtype", name, passed=type_matches)
    # Values of the wrong type cannot be compared with the bounds, so only check whether they are missing.
    bounds = (contract.low, contract.high) if type_matches else ()
    is_invalid = in_range(name, *bounds, ignore_missing=contract.nullable).fails(df)
    if type_matches and contract.allowed is not None:
        is_invalid |= in_set(name, contract.allowed, ignore_missing=True).fails(df)
    yield outcome("values", name, count_if(is_invalid))
    if contract.is_unique:
        yield outcome(
            "unique", name, unique(name, ignore_missing=contract.nullable).n_failed(df)
        )


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise a ``ValidationError`` unless the table has exactly these columns in this order. Reads only the schema."""
    if df.columns != list(names):
        raise ValidationError(
            f"Expected the {len(names)} columns {list(names)}, found {df.columns}."
        )
