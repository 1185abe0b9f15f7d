"""Helpers for building test tables and comparing results with expected rows or SQL specifications."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewise.datasets import SCHEMAS
from tablewise.plans.specifications import load_sql_specification
from tablewise.session import overridden

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def arrow_table(ddl_or_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema or a table name in ``SCHEMAS``. Omitted values are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(ddl_or_name, ddl_or_name)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def table(
    spark: SparkSession, ddl_or_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from the same schema and row formats as ``arrow_table``."""
    return spark.createDataFrame(
        arrow_table(ddl_or_name, rows), SCHEMAS.get(ddl_or_name, ddl_or_name)
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows its Parquet scans output after pruning and data skipping."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so optimizations based on them would miss NaN values.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (True, 0) if math.isnan(value) else (False, value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual_rows = sorted(_to_tuples(actual.toArrow()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_equal, row, other)
        ), f"{row} != {other} ({len(actual_rows)}, {len(expected_rows)})"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def assert_matches_specification(
    job: Callable, result: DataFrame, data_dir: str
) -> None:
    """Assert that a job's result matches the column names, types and rows of its SQL specification."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_sql_specification(job))
        dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), dtype))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert result.dtypes == dtypes, f"{result.dtypes} != {dtypes}"
        assert_rows_equal(result, expected.fetchall())
