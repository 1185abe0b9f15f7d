"""Create, load and modify Parquet tables in the session catalog.

Parquet files are immutable, so updates and deletes rewrite only the affected partitions. A full table replacement
writes to a new directory and points the catalog at it, without moving any files. Each table is assumed to have a
single writer at a time.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tablewise.functions.columns import equals_all, is_true, literal
from tablewise.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_groups,
    never_broadcast,
)
from tablewise.operators.layout import lay_out_for_folders
from tablewise.session import checkpoint, get_shared_dir, unique_name
from tablewise.sources.clustering import Clustering
from tablewise.sources.paths import StoragePath

_Transform = Callable[[DataFrame], DataFrame]
_STAGING_SUFFIX = "__successor"
# Metadata that must match for one table to replace another with only a location change.
_TABLE_DEFINITION_FIELDS = (
    "type",
    "provider",
    "columns",
    "bucket_columns",
    "num_buckets",
    "sort_columns",
    "table_properties",
)


def quoted(name: str) -> str:
    """Quote each part of a dotted name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_literal(value: Any) -> str:
    """Format a value as a SQL string literal, for DDL clauses that do not support parameter binding."""
    return (
        "NULL"
        if value is None
        else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def schema_exists(spark: SparkSession, schema: str) -> bool:
    """Return whether the schema exists in the catalog."""
    return spark.catalog.databaseExists(quoted(schema))


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table or view exists, completing any replacement interrupted before its final rename."""
    if spark.catalog.tableExists(quoted(table)):
        return True
    if staging_exists := spark.catalog.tableExists(quoted(table + _STAGING_SUFFIX)):
        _rename(spark, table + _STAGING_SUFFIX, table)
    return staging_exists


def _rename(spark: SparkSession, table: str, new_name: str) -> None:
    """Rename a table. Used only on external tables, where this is a metadata-only operation."""
    spark.sql(f"ALTER TABLE {quoted(table)} RENAME TO {quoted(new_name)}")


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist."""
    location_clause = f"LOCATION {sql_literal(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} {location_clause}")


def create_scratch_schema(spark: SparkSession, label: str) -> str:
    """Create a uniquely named schema in the shared directory, for jobs whose caller does not specify one."""
    schema = unique_name(label)
    create_schema(spark, schema, f"{get_shared_dir(spark)}/{schema}")
    return schema


def _create_parent_schema(spark: SparkSession, table: str) -> None:
    if schema := table.rpartition(".")[0]:
        create_schema(spark, schema)


def create_table(
    spark: SparkSession,
    table: str,
    columns: StructType | str,
    partition_by: Sequence[str] = (),
    clustering: Clustering | None = None,
    properties: Mapping[str, str] | None = None,
    location: str | None = None,
) -> None:
    """Create a table and its parent schema if they do not exist."""
    if table_exists(spark, table):
        return
    _create_parent_schema(spark, table)
    clauses = [
        f"({columns if isinstance(columns, str) else columns.toNullable().toDDL()}) USING parquet"
    ]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    if clustering:
        order = ", ".join(map(quoted, [clustering.key, *clustering.then_by]))
        clauses.append(
            f"CLUSTERED BY ({quoted(clustering.key)}) SORTED BY ({order}) INTO {clustering.buckets} BUCKETS"
        )
        clauses.append(f"OPTIONS ({_format_assignments(clustering.file_options())})")
    if properties:
        clauses.append(f"TBLPROPERTIES ({_format_assignments(properties)})")
    if location:
        clauses.append(f"LOCATION {sql_literal(location)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(table)} {' '.join(clauses)}")


def _format_assignments(
    values: Mapping[str, Any], format_name: Callable[[str], str] = sql_literal
) -> str:
    return ", ".join(
        f"{format_name(name)} = {sql_literal(value)}" for name, value in values.items()
    )


def set_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    """Set the given table properties, leaving the others unchanged."""
    spark.sql(
        f"ALTER TABLE {quoted(table)} SET TBLPROPERTIES ({_format_assignments(properties)})"
    )


def truncate_table(spark: SparkSession, table: str) -> None:
    """Delete all rows from a table."""
    if table_details(spark, table)["type"] == "MANAGED":
        spark.sql(f"TRUNCATE TABLE {quoted(table)}")
    else:
        _replace_rows(read_table(spark, table).limit(0), table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table from the catalog if it exists, along with any leftover staging table."""
    for name in (table + _STAGING_SUFFIX, table):
        _drop(spark, name)


def _drop(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quoted(table)}")


def drop_schema(spark: SparkSession, schema: str) -> None:
    """Drop a schema and its tables from the catalog if it exists."""
    spark.sql(f"DROP SCHEMA IF EXISTS {quoted(schema)} CASCADE")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, so that writes from other sessions or streams are visible."""
    if table_exists(spark, table):
        spark.catalog.refreshTable(quoted(table))
    return spark.table(quoted(table))


def table_details(spark: SparkSession, table: str) -> dict[str, Any]:
    """Return a table's catalog metadata."""
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)} AS JSON").first()[0]
    )


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the properties set on a table."""
    return table_details(spark, table).get("table_properties", {})


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return table_details(spark, table).get("partition_columns", [])


def _align_to_schema(rows: DataFrame, columns: StructType) -> DataFrame:
    input_cols = {name.lower() for name in rows.columns}
    if unknown_cols := input_cols - {name.lower() for name in columns.names}:
        raise ValueError(f"The table has no columns {sorted(unknown_cols)}.")
    values = [
        col(f"`{field.name}`") if field.name.lower() in input_cols else lit(None)
        for field in columns
    ]
    return rows.select(
        *[
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, columns)
        ]
    )


def _parse_clustering(details: Mapping[str, Any]) -> Clustering | None:
    if len(details.get("bucket_columns", [])) != 1:
        return None
    return Clustering(
        details["bucket_columns"][0],
        details["num_buckets"],
        details.get("sort_columns", [])[1:],
    )


def _prepare_for_write(rows: DataFrame, table: str) -> DataFrame:
    """Align rows to the table schema and repartition them so each task writes to few partitions and buckets."""
    details = table_details(rows.sparkSession, table)
    rows = _align_to_schema(rows, rows.sparkSession.table(quoted(table)).schema)
    partition_by = details.get("partition_columns", [])
    if clustering := _parse_clustering(details):
        bucket = pmod(F.hash(clustering.key), lit(clustering.buckets))
        return lay_out_for_folders(
            rows.withColumn("_bucket", bucket), [*partition_by, "_bucket"]
        ).drop("_bucket")
    return lay_out_for_folders(rows, partition_by)


def insert_rows(rows: DataFrame, table: str) -> None:
    """Append by column name, casting to the table's types. Missing columns become null; unknown ones raise an error."""
    _prepare_for_write(rows, table).write.insertInto(quoted(table))


def append_table(rows: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table, creating it and its parent schema if they do not exist."""
    create_table(rows.sparkSession, table, rows.schema, partition_by)
    insert_rows(rows, table)


def replace_table(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
    clustering: Clustering | None = None,
) -> DataFrame:
    """Create or replace a table with the given rows, creating its parent schema if needed, and return the new table.

    The rows may be derived from the table itself. They are written to a new version directory, followed by a
    metadata-only swap. A failure leaves the old data in place or, during the final steps, the new data. Previous
    versions are retained for in-flight readers; ``unused_versions`` lists them.
    """
    spark = rows.sparkSession
    temp_table = unique_name(table)
    _create_parent_schema(spark, table)
    location = str(_versions_folder(spark, table) / unique_name("version"))
    create_table(
        spark, temp_table, rows.schema, partition_by, clustering, properties, location
    )
    try:
        insert_rows(rows, temp_table)
        if not table_exists(spark, table):
            _rename(spark, temp_table, table)
        elif _differ_only_in_location(
            table_details(spark, temp_table), table_details(spark, table)
        ):
            spark.sql(
                f"ALTER TABLE {quoted(table)} SET LOCATION {sql_literal(location)}"
            )
        else:
            _drop(spark, table + _STAGING_SUFFIX)
            _rename(spark, temp_table, table + _STAGING_SUFFIX)
            _drop(spark, table)
            _rename(spark, table + _STAGING_SUFFIX, table)
    finally:
        _drop(spark, temp_table)
    return read_table(spark, table)


def unused_versions(spark: SparkSession, table: str) -> list[str]:
    """List superseded and incomplete version directories. They are safe to delete while no job uses the table."""
    versions_dir = _versions_folder(spark, table)
    current_location = (
        table_details(spark, table)["location"] if table_exists(spark, table) else ""
    )
    return [
        f"{versions_dir}/{name}"
        for name in versions_dir.names()
        if not current_location.endswith(name)
    ]


def _versions_folder(spark: SparkSession, table: str) -> StoragePath:
    schema, _, name = table.rpartition(".")
    schema_location = spark.catalog.getDatabase(
        quoted(schema or spark.catalog.currentDatabase())
    ).locationUri
    return StoragePath(spark, f"{schema_location}/{name.lower()}.versions")


def _differ_only_in_location(new: Mapping[str, Any], old: Mapping[str, Any]) -> bool:
    """Return whether two table definitions match apart from their location.

    Always false for partitioned tables, because the catalog stores a separate location for each partition.
    """
    is_partitioned = new.get("partition_columns") or old.get("partition_columns")
    return not is_partitioned and all(
        new.get(field) == old.get(field) for field in _TABLE_DEFINITION_FIELDS
    )


def _replace_rows(rows: DataFrame, table: str) -> None:
    details = table_details(rows.sparkSession, table)
    layout = (
        details.get("partition_columns", []),
        details.get("table_properties"),
        _parse_clustering(details),
    )
    replace_table(rows, table, *layout)


def delete_where(spark: SparkSession, table: str, condition: Column | str) -> None:
    """Delete rows where the condition is true, keeping those where it is false or null.

    The predicate is pushed down to the scan that finds the affected partitions.
    """
    predicate = expr(condition) if isinstance(condition, str) else condition
    _rewrite_partitions(
        spark,
        table,
        touched=lambda rows: rows.filter(predicate),
        change=lambda rows: rows.filter(~is_true(predicate)),
    )


def delete_matching(keys: DataFrame, table: str, within: Column | str = "true") -> None:
    """Delete rows that match a row of ``keys`` on all of its columns, using null-safe equality.

    ``within`` is a predicate on partition columns, used for partition pruning.
    """
    delete_keys = broadcast_if_small(checkpoint(keys.distinct()))
    _rewrite_partitions(
        keys.sparkSession,
        table,
        touched=lambda rows: join_groups(
            rows.filter(within), delete_keys, keys.columns, "left_semi"
        ),
        change=lambda rows: join_groups(rows, delete_keys, keys.columns, "left_anti"),
    )


def delete_by_cluster_key(keys: DataFrame, table: str, within: Column) -> None:
    """Delete rows by cluster key from a partitioned, clustered table, in the partitions selected by ``within``.

    Other partitions are pruned, and only those with deleted rows are rewritten. Existing rows are not shuffled: a small
    key set is broadcast, and a large one uses a bucketed join if it comes from a table with the same clustering.
    """
    spark = keys.sparkSession
    details = table_details(keys.sparkSession, table)
    key = _parse_clustering(details).key
    partition_by = details["partition_columns"]
    delete_keys = keys.select(key, lit(True).alias("_doomed"))
    partition = _partition_name(partition_by)
    delete_keys = (
        broadcast(delete_keys)
        if fits_broadcast(delete_keys)
        else never_broadcast(delete_keys)
    )
    target_df = read_table(spark, table).filter(within)
    counts_df = (
        target_df.join(delete_keys, key, "left")
        .groupBy(*partition_by)
        .agg(count("_doomed"), count("*"))
    )
    counts = counts_df.select(partition, counts_df[-2], counts_df[-1]).collect()
    if to_rewrite := [
        name for name, n_deleted, n_rows in counts if 0 < n_deleted < n_rows
    ]:
        _swap_in(
            target_df.filter(partition.isin(to_rewrite))
            .join(delete_keys, key, "left_anti")
            .select(target_df.columns),
            table,
        )
    for empty_partition in (
        name for name, n_deleted, n_rows in counts if n_deleted == n_rows
    ):
        drop_partition(
            spark, table, dict(zip(partition_by, json.loads(empty_partition)))
        )


def update_where(
    spark: SparkSession,
    table: str,
    filters: Mapping[str, Any],
    values: Mapping[str, Any],
) -> None:
    """Set columns to the given values or expressions in rows that match every equality filter."""
    predicate = equals_all(filters)
    assignments = {
        name: when(predicate, literal(value)).otherwise(col(name))
        for name, value in values.items()
    }

    def get_old_and_new_rows(rows: DataFrame) -> DataFrame:
        return rows.filter(predicate).union(
            _align_to_schema(
                rows.filter(predicate).withColumns(assignments), rows.schema
            )
        )

    _rewrite_partitions(
        spark,
        table,
        touched=get_old_and_new_rows,
        change=lambda rows: rows.withColumns(assignments),
    )


def replace_where(new_rows: DataFrame, table: str, condition: Column) -> None:
    """Replace the rows where the condition is true with ``new_rows``."""
    _replace(
        new_rows,
        table,
        lambda rows: rows.filter(condition),
        lambda rows: rows.filter(~is_true(condition)),
    )


def upsert_rows(updates: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Upsert by key: replace matching rows and insert the rest, using null-safe equality.

    If the keys include the table's partition columns, only the partitions present in ``updates`` are read.
    """
    updates = checkpoint(updates)
    update_keys = broadcast_if_small(updates.select(*keys).distinct())
    keys_include_partition_cols = set(
        _partition_columns(updates.sparkSession, table)
    ) <= set(keys)
    _replace(
        updates,
        table,
        replaced=(
            None
            if keys_include_partition_cols
            else lambda rows: join_groups(rows, update_keys, keys, "left_semi")
        ),
        kept=lambda rows: join_groups(rows, update_keys, keys, "left_anti"),
    )


def drop_partition(spark: SparkSession, table: str, values: Mapping[str, Any]) -> None:
    """Drop a partition if it exists, given a value for each partition column."""
    partition_spec = f"PARTITION ({_format_assignments(values, quoted)})"
    details = table_details(spark, table)
    if details["type"] != "MANAGED":
        # Dropping an external partition leaves its files, so empty it first or its rows reappear on the next insert.
        nulls = ", ".join(["NULL"] * (len(details["columns"]) - len(values)))
        spark.sql(
            f"INSERT OVERWRITE {quoted(table)} {partition_spec} SELECT {nulls} WHERE false"
        )
    spark.sql(f"ALTER TABLE {quoted(table)} DROP IF EXISTS {partition_spec}")


def overwrite_partitions(rows: DataFrame, table: str) -> None:
    """Dynamically overwrite the partitions present in ``rows``, committing only after the whole job succeeds."""
    _swap_in(_prepare_for_write(rows, table), table)


def _swap_in(rows: DataFrame, table: str) -> None:
    overwrite_sql = f"INSERT OVERWRITE {quoted(table)} WITH (partitionOverwriteMode = 'dynamic') SELECT * FROM {{rows}}"
    rows.sparkSession.sql(overwrite_sql, rows=rows)


def _partition_name(partition_by: Sequence[str]) -> Column:
    return to_json(array(*[col(name).cast("string") for name in partition_by]))


def _replace(
    new_rows: DataFrame, table: str, replaced: _Transform | None, kept: _Transform
) -> None:
    """Rewrite the affected partitions with the rows selected by ``kept`` plus ``new_rows``.

    ``replaced`` selects the rows being replaced, or is ``None`` if each is known to share a partition with a new row.
    """
    spark = new_rows.sparkSession
    new_rows = _align_to_schema(new_rows, spark.table(quoted(table)).schema)
    _rewrite_partitions(
        spark,
        table,
        touched=lambda rows: replaced(rows).union(new_rows) if replaced else new_rows,
        change=lambda rows: kept(rows).union(new_rows),
        may_empty=replaced is not None,
    )


def _rewrite_partitions(
    spark: SparkSession,
    table: str,
    touched: _Transform,
    change: _Transform,
    may_empty: bool = True,
) -> None:
    """Apply ``change`` to the existing or new partitions of the rows returned by ``touched``."""
    target_df = read_table(spark, table)
    partition_by = _partition_columns(spark, table)
    if not partition_by:
        _replace_rows(_align_to_schema(change(target_df), target_df.schema), table)
        return

    partition = _partition_name(partition_by)

    def collect_partitions(rows: DataFrame) -> set[str]:
        """Collect the distinct partition values. Like the catalog, the result holds only one entry per partition."""
        return {
            row[0]
            for row in rows.select(*partition_by).distinct().select(partition).collect()
        }

    affected_partitions = collect_partitions(touched(target_df))
    if not affected_partitions:
        return
    updated_df = change(target_df.filter(partition.isin(*affected_partitions)))
    empty_partitions = (
        affected_partitions - collect_partitions(updated_df) if may_empty else set()
    )
    overwrite_partitions(updated_df, table)
    for values in map(json.loads, empty_partitions):
        drop_partition(spark, table, dict(zip(partition_by, values)))
