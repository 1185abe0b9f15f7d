"""Missing value handling. Spark orders NaN above all numbers, so convert it to null before checks and statistics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import DoubleType, FloatType

from tablewise.functions.columns import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), as_column(value))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return when(as_column(text) != "", as_column(text))


def missing_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in a floating-point column. Columns of other types are returned unchanged."""
    is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
    return nan_to_null(name) if is_float else col(name)
