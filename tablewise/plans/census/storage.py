"""Census storage and table maintenance jobs."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewise.datasets import load
from tablewise.operators.joins import union_all
from tablewise.operators.layout import compute_range_boundaries, range_number
from tablewise.operators.ranking import latest_per_key
from tablewise.operators.transform import select_where, nan_to_null
from tablewise.session import checkpoint, run_concurrently, scratch_path
from tablewise.sources import tables, views
from tablewise.sources.files import read_source, write_files
from tablewise.sources.folders import read_partition_folders, write_partition_folders
from tablewise.sources.replication import merge_snapshots

FILE_FORMATS = ("csv", "tsv", "json", "parquet", "orc")
SAMPLE_PARTITIONS = ("2022|NORTE", "2023|NORTE", "2023|SUL", "2021|RURAL", "2030|SUL")


def yearly_snapshots(schools: DataFrame) -> DataFrame:
    """Return the latest record per school and year, breaking ties by teacher count and then zone, both descending."""
    order_by = ["atualizado_em", "professores_qtd", "bairro_zona"]
    cleaned_df = nan_to_null(schools.dropna(subset=["escola_id", "ano"]))
    return latest_per_key(
        cleaned_df.select("escola_id", "ano", *reversed(order_by)),
        ["escola_id", "ano"],
        order_by,
    )


def school_table_maintenance(
    spark: SparkSession, data_dir: str, schema: str | None = None, year: int = 2023
) -> DataFrame:
    """Reload the schools table, insert a year without names, rename the rural zone and delete the smallest schools."""
    table = f"{schema or tables.create_scratch_schema(spark, 'census')}.schools"
    columns = ["escola_id", "ano", "nome", "bairro_zona", "professores_qtd"]
    schools = load(spark, data_dir, "schools").select(*columns)
    if tables.table_exists(spark, table):
        tables.truncate_table(spark, table)
    else:
        tables.create_table(spark, table, schools.schema, partition_by=["ano"])
    is_target_year = col("ano").eqNullSafe(year)
    tables.insert_rows(schools.filter(~is_target_year), table)
    tables.insert_rows(schools.filter(is_target_year).drop("nome"), table)
    tables.update_where(
        spark,
        table,
        {"bairro_zona": "RURAL", "ano": year - 1},
        {"bairro_zona": "CAMPO"},
    )
    tables.delete_where(spark, table, "professores_qtd < 5")
    return select_where(tables.read_table(spark, table), columns)


def school_upsert(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    year: int = 2023,
    num_partitions: int = 8,
) -> DataFrame:
    """Upsert one year's snapshot into a table of the previous year, replacing existing schools and inserting new ones.

    The table is range-partitioned by school ID, and only partitions with updates are rewritten.
    """
    table = f"{schema or tables.create_scratch_schema(spark, 'census')}.current_schools"
    schools = load(spark, data_dir, "schools")
    id_range = range_number(
        "escola_id", compute_range_boundaries(schools, "escola_id", num_partitions)
    )
    snapshots = yearly_snapshots(schools).withColumn("id_range", id_range)
    tables.replace_table(
        snapshots.filter(col("ano") == year - 1), table, partition_by=["id_range"]
    )
    tables.upsert_rows(
        snapshots.filter(col("ano") == year), table, ["id_range", "escola_id"]
    )
    return tables.read_table(spark, table).drop("id_range")


def school_history_snapshot(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of school zones and teacher counts: backfill past years, then merge the latest."""
    table = f"{schema or tables.create_scratch_schema(spark, 'census')}.school_history"
    tracked_columns = ["bairro_zona", "professores_qtd"]
    snapshots = checkpoint(
        yearly_snapshots(load(spark, data_dir, "schools")).drop("atualizado_em")
    )
    is_latest = col("ano") == snapshots.agg(F.max("ano")).scalar()
    for batch_df in (snapshots.filter(~is_latest), snapshots.filter(is_latest)):
        merge_snapshots(
            batch_df, table, key=["escola_id"], taken_at="ano", tracked=tracked_columns
        )
    return tables.read_table(spark, table).select(
        "escola_id", "valid_from", "valid_to", *tracked_columns
    )


def school_views_refresh(
    spark: SparkSession, data_dir: str, schema: str | None = None, year: int = 2023
) -> DataFrame:
    """Append a year and return zone totals from a view and from a materialized view before and after its refresh."""
    schema = schema or tables.create_scratch_schema(spark, "census")
    base_table = f"{schema}.census"
    view = f"{schema}.zone_totals"
    materialized_view = f"{schema}.stored_zone_totals"
    query = f"""
        SELECT bairro_zona, count(*) AS n_rows, count_if(modalidade_inf) AS n_preschool
        FROM {tables.quoted(base_table)} GROUP BY bairro_zona"""
    schools = load(spark, data_dir, "schools")
    tables.replace_table(schools.filter(col("ano") < year), base_table)
    views.create_view(spark, view, query)
    views.create_materialized_view(spark, materialized_view, query)
    tables.insert_rows(
        schools.filter(col("ano").isNull() | (col("ano") >= year)), base_table
    )
    stale_df = checkpoint(tables.read_table(spark, materialized_view))
    views.refresh_materialized_view(spark, materialized_view)
    totals_by_stage = {
        "view": tables.read_table(spark, view),
        "stale": stale_df,
        "refreshed": tables.read_table(spark, materialized_view),
    }
    return union_all(
        totals.select(lit(stage).alias("stage"), "*")
        for stage, totals in totals_by_stage.items()
    )


def file_format_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schema: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Export the census in every file format and as a table, then read each back using its source specification."""
    schools = load(spark, data_dir, "schools")
    output = output or scratch_path(spark, "census_exports")
    table = (
        f"{schema or tables.create_scratch_schema(spark, 'census')}.exported_schools"
    )
    write_table = {"overwrite": tables.replace_table, "append": tables.append_table}[
        mode
    ]
    export_tasks = [
        partial(write_files, schools, f"{output}/{fmt}", fmt, mode)
        for fmt in FILE_FORMATS
    ]
    run_concurrently(spark, partial(write_table, schools, table), *export_tasks)

    locations = {fmt: {"path": f"{output}/{fmt}"} for fmt in FILE_FORMATS} | {
        "table": {"name": table}
    }
    columns = [
        "escola_id",
        "ano",
        "nome",
        "fundamental_qtd",
        "modalidade_fund",
        "atualizado_em",
    ]
    reloaded_dfs = {
        kind: read_source(
            spark, {kind: {**location, "schema": schools.schema}}, columns
        )
        for kind, location in locations.items()
    }
    return union_all(
        df.select(lit(kind).alias("source_kind"), "*")
        for kind, df in reloaded_dfs.items()
    )


def read_census_partitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keys: Collection[str] = SAMPLE_PARTITIONS,
) -> DataFrame:
    """Write the census partitioned by year and zone, then read only the partitions with the given keys."""
    schools = load(spark, data_dir, "schools").filter(
        "ano IS NOT NULL AND bairro_zona != ''"
    )
    output = output or scratch_path(spark, "census_partitions")
    partition_columns = ["ano", "bairro_zona"]
    write_partition_folders(schools, output, partition_columns)
    selected_df = read_partition_folders(
        spark, output, schools.schema, partition_columns, keys, allow_missing=True
    )
    return selected_df.select("partition_key", "escola_id", "nome", "professores_qtd")
