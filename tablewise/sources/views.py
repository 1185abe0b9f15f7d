"""Run SQL scripts and manage views and manually refreshed materialized views."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewise.functions.columns import literal
from tablewise.sources.tables import (
    drop_table,
    quoted,
    replace_table,
    table_exists,
    table_properties,
)

_DEFINITION_PROPERTY = "tablewise.definition"


def run_sql(
    spark: SparkSession,
    statements: str | Sequence[str],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run statements in order and return the result of the last one. Execution stops at the first failure.

    ``:name`` markers are bound as parameters, never interpolated. Use ``IDENTIFIER(:name)`` for table names.
    """
    *leading_statements, last_statement = (
        [statements] if isinstance(statements, str) else statements
    )
    bind_params = {name: literal(value) for name, value in (parameters or {}).items()}
    for statement in leading_statements:
        result = spark.sql(statement, bind_params)
        if not result.isLocal():
            # Commands run eagerly but queries are lazy, so force evaluation to surface any errors.
            result.write.format("noop").mode("append").save()
    return spark.sql(last_statement, bind_params)


def create_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a view."""
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(view)} AS {query}")


def drop_view(spark: SparkSession, view: str) -> None:
    """Drop a view if it exists."""
    spark.sql(f"DROP VIEW IF EXISTS {quoted(view)}")


def create_materialized_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a materialized view, storing the query's result as a table and its SQL as a property."""
    if table_exists(spark, view):
        _get_view_definition(spark, view)
    replace_table(spark.sql(query), view, properties={_DEFINITION_PROPERTY: query})


def refresh_materialized_view(spark: SparkSession, view: str) -> None:
    """Recompute a materialized view from its stored query. If the query fails, the view is left unchanged."""
    create_materialized_view(spark, view, _get_view_definition(spark, view))


def drop_materialized_view(spark: SparkSession, view: str) -> None:
    """Drop a materialized view if it exists. Raise ``ValueError`` instead if the name refers to a regular table."""
    if table_exists(spark, view) and _get_view_definition(spark, view):
        drop_table(spark, view)


def _get_view_definition(spark: SparkSession, view: str) -> str:
    query = table_properties(spark, view).get(_DEFINITION_PROPERTY)
    if query is None:
        raise ValueError(f"{view} is not a materialized view.")
    return query
