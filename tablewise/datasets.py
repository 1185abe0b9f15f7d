"""Schemas and loaders for the input tables of the built-in jobs.

The run history, partition and lineage operators expect these column names. Timestamps are timezone-naive UTC.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # All events emitted by runs. The log is ordered by id: "latest" always means the highest id.
    "event_logs": """
        id BIGINT, run_id STRING, event_type STRING, ts TIMESTAMP_NTZ, step_key STRING, asset_key STRING,
        partition_key STRING, body STRING""",
    "asset_event_tags": """
        id BIGINT, event_id BIGINT, asset_key STRING, tag_key STRING, tag_value STRING,
        event_timestamp TIMESTAMP_NTZ""",
    "runs": """
        run_id STRING, id BIGINT, job_name STRING, status STRING, partition_key STRING,
        create_timestamp TIMESTAMP_NTZ, update_timestamp TIMESTAMP_NTZ, start_time DOUBLE, end_time DOUBLE""",
    "run_tags": "id BIGINT, run_id STRING, tag_key STRING, tag_value STRING",
    # Asset definitions, each with its partition calendar, freshness policy and last wipe timestamp.
    "asset_nodes": """
        asset_key STRING, group_name STRING, job_name STRING, op_name STRING, code_version STRING,
        is_source BOOLEAN, is_observable BOOLEAN, grain STRING, start_date DATE, minute_offset INT, hour_offset INT,
        day_offset INT, end_offset INT, tz_name STRING, static_keys ARRAY<STRING>, max_lag_minutes DOUBLE,
        due_hour INT, wipe_timestamp TIMESTAMP_NTZ""",
    # Lineage edges, each with its child-to-parent partition mapping.
    "asset_deps": """
        child STRING, parent STRING, mapping_kind STRING, start_shift INT, end_shift INT, parent_keys ARRAY<STRING>,
        key_pairs ARRAY<STRUCT<parent_key: STRING, child_key: STRING>>""",
    "backfill_targets": """
        backfill_id STRING, created_at TIMESTAMP_NTZ, asset_key STRING, first_key STRING, last_key STRING""",
    # Sensor and schedule evaluations.
    "job_ticks": """
        id BIGINT, instigator STRING, tick_type STRING, status STRING, ts TIMESTAMP_NTZ, asset_key STRING,
        cursor_id BIGINT, skip_reason STRING,
        error_info STRUCT<cls_name: STRING, message: STRING, stack: ARRAY<STRING>>,
        run_requests ARRAY<STRUCT<
            run_key: STRING, job_name: STRING, tags: ARRAY<STRUCT<tag_key: STRING, tag_value: STRING>>>>,
        partition_requests ARRAY<STRUCT<partitions_def: STRING, request_type: STRING, partition_key: STRING>>""",
    "schools": """
        escola_id BIGINT, ano INT, nome STRING, municipio STRING, bairro_zona STRING, fundamental_qtd DOUBLE,
        infantil_qtd DOUBLE, modalidade_fund BOOLEAN, modalidade_inf BOOLEAN, professores_qtd DOUBLE,
        auxiliares_qtd DOUBLE, atualizado_em TIMESTAMP_NTZ""",
    "temperatures": "station STRING, valid_at STRING, tmpf STRING",
    "stations": "station STRING, country STRING, state_code STRING, zip STRING",
    "populations": "country STRING, continent STRING, rg STRING, pop2018 BIGINT, pop2019 BIGINT, change_pct STRING",
}


def load(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, applying its declared schema (if any) unless ``as_stored`` is set."""
    reader = (
        spark.read
        if as_stored or name not in SCHEMAS
        else spark.read.schema(SCHEMAS[name])
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same data directory."""
    return [load(spark, data_dir, name) for name in names]
