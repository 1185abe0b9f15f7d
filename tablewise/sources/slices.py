"""Reads and overwrites of table slices defined by partition predicates."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tablewise.functions.columns import all_of, is_true, literal
from tablewise.session import checkpoint
from tablewise.sources.tables import append_table, replace_where, table_exists


@dataclass(frozen=True)
class RangeDimension:
    """A dimension matching rows whose SQL ``expression`` is in the half-open range ``[start, end)``."""

    expression: str
    start: Any
    end: Any

    def condition(self) -> Column:
        """Return the filter predicate for this dimension."""
        value = expr(self.expression)
        return (value >= literal(self.start)) & (value < literal(self.end))


@dataclass(frozen=True)
class KeyDimension:
    """A dimension matching rows whose SQL ``expression`` is in ``keys``. An empty collection matches no rows."""

    expression: str
    keys: Collection

    def condition(self) -> Column:
        """Return the filter predicate for this dimension."""
        return expr(self.expression).isin([literal(key) for key in self.keys])


Dimension = RangeDimension | KeyDimension


def _slice_predicate(dimensions: Sequence[Dimension]) -> Column:
    return all_of(dimension.condition() for dimension in dimensions)


def read_slice(
    df: DataFrame, dimensions: Sequence[Dimension], columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` (default: all) from rows matching every dimension, with filter and projection pushdown."""
    return df.filter(_slice_predicate(dimensions)).select(*(columns or ["*"]))


def overwrite_slice(
    df: DataFrame,
    table: str,
    dimensions: Sequence[Dimension],
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite a slice with ``df``, or the whole table if there are no dimensions.

    The table and its schema are created if missing. A row outside the slice raises an error before anything is written,
    since a rerun would duplicate it rather than replace it.
    """
    predicate = _slice_predicate(dimensions)
    if dimensions:
        df = checkpoint(df)
        if invalid_row := df.filter(~is_true(predicate)).first():
            raise ValueError(
                f"Cannot write {invalid_row} to {table}: it lies outside the slice {list(dimensions)}."
            )
    if table_exists(df.sparkSession, table):
        replace_where(df, table, predicate)
    else:
        append_table(df, table, partition_by)
