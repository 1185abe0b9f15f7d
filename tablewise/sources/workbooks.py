"""Bulk import of Excel workbooks. The XLSX format limits a sheet to about a million rows."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.types import StructType

from tablewise.sources.tables import append_table
from tablewise.sources.xlsx import ActiveSheet

_ROWS_PER_BATCH = 10_000
_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


def read_workbooks(
    spark: SparkSession, path: str, columns: StructType | str
) -> DataFrame:
    """Read the active sheet of every ``.xlsx`` file at ``path``, casting to the given column types.

    Row 1 is the header, with columns in any order. Empty and error cells become null; a missing column raises an error.
    """
    columns = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    col_names = columns.names
    datetime_cols = {
        field.name for field in columns if isinstance(field.dataType, _TIME_TYPES)
    }

    def read_sheet_batches(file_name: str, content: bytes) -> Iterator[pa.RecordBatch]:
        sheet = ActiveSheet(content)
        rows = sheet.rows()
        header = {name: index for index, name in next(rows, {}).items()}
        if missing_cols := [name for name in col_names if name not in header]:
            raise ValueError(
                f"The active sheet of {file_name} has no columns {missing_cols}."
            )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            cells = {
                name: [row.get(header[name]) for row in chunk] for name in col_names
            }
            cells |= {
                name: [cell and sheet.as_time(cell) for cell in cells[name]]
                for name in datetime_cols
            }
            yield pa.record_batch(
                {name: pa.array(values, pa.string()) for name, values in cells.items()}
            )

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["path"], batch["content"]):
                yield from read_sheet_batches(file_name.as_py(), content.as_py())

    files_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.xlsx").select(
        "path", "content"
    )
    raw_df = files_df.mapInArrow(
        parse_workbooks,
        StructType([StructField(name, StringType()) for name in col_names]),
    )
    return raw_df.select(
        *[_cast_cell(raw_df[index], field) for index, field in enumerate(columns)]
    )


def _cast_cell(cell: Column, field: StructField) -> Column:
    """Cast a string cell to the field's type.

    Integers are cast via decimal because Excel has a single numeric type and may store them as ``2.0`` or ``1E+15``.
    """
    value = (
        cell.cast("decimal(38, 0)")
        if isinstance(field.dataType, IntegralType)
        else cell
    )
    return value.cast(field.dataType).alias(field.name)


def import_workbooks(
    spark: SparkSession, schema: str, table: str, path: str, columns: StructType | str
) -> None:
    """Read workbooks, remove apostrophes from string columns and append to a table, creating it if needed."""
    df = read_workbooks(spark, path, columns)
    string_cols = {
        name: df[index]
        for index, (name, dtype) in enumerate(df.dtypes)
        if dtype == "string"
    }
    cleaned_cols = {
        name: replace(column, lit("'")) for name, column in string_cols.items()
    }
    append_table(df.withColumns(cleaned_cols), f"{schema}.{table}")
