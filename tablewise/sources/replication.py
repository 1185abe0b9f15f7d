"""Table replication: sync modes, SCD Type 2 history and retention."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct

from tablewise.functions.columns import any_of, equals_all, literal
from tablewise.session import checkpoint
from tablewise.sources.tables import (
    append_table,
    create_table,
    delete_where,
    insert_rows,
    quoted,
    read_table,
    replace_table,
    replace_where,
)
from tablewise.sources.views import create_view


class SyncMode(StrEnum):
    """Strategy for loading source rows into the target table."""

    FULL_OVERWRITE = "full_overwrite"
    FULL_APPEND = "full_append"
    INCREMENTAL_APPEND = "incremental_append"
    INCREMENTAL_DEDUP = "incremental_dedup"


def sync_table(
    source: DataFrame,
    table: str,
    mode: SyncMode | str,
    cursor: str | None = None,
    primary_key: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
) -> None:
    """Replicate a source into a table.

    Incremental modes load rows whose ``cursor`` exceeds the target's high-water mark, so no separate state is needed.
    ``INCREMENTAL_DEDUP`` appends to ``<table>_history`` and creates ``table`` as a view of the latest row per key.
    """
    match SyncMode(mode):
        case SyncMode.FULL_OVERWRITE:
            replace_table(source, table)
        case SyncMode.FULL_APPEND:
            append_table(source, table)
        case SyncMode.INCREMENTAL_APPEND if cursor:
            _append_incremental(source, table, cursor)
        case SyncMode.INCREMENTAL_DEDUP if cursor and primary_key:
            history_table = f"{table}_history"
            _append_incremental(source, history_table, cursor)
            create_view(
                source.sparkSession,
                table,
                _latest_rows_sql(history_table, primary_key, [cursor, *tie_breakers]),
            )
        case _:
            raise ValueError(
                "An incremental sync needs a cursor, and de-duplication needs a primary key."
            )


def _append_incremental(source: DataFrame, table: str, cursor: str) -> None:
    create_table(source.sparkSession, table, source.schema)
    # A literal watermark allows predicate pushdown. Arrow returns timestamps independently of the local time zone.
    watermark = (
        read_table(source.sparkSession, table)
        .agg(F.max(cursor))
        .toArrow()[0][0]
        .as_py()
    )
    is_new = (
        col(cursor).isNotNull()
        if watermark is None
        else col(cursor) > literal(watermark)
    )
    insert_rows(source.filter(is_new), table)


def _latest_rows_sql(table: str, key: Sequence[str], order: Sequence[str]) -> str:
    return f"""
        SELECT latest.* FROM (
            SELECT max_by(struct(*), struct({', '.join(map(quoted, order))})) AS latest
            FROM {quoted(table)}
            WHERE {' AND '.join(f'{quoted(name)} IS NOT NULL' for name in key)}
            GROUP BY {', '.join(map(quoted, key))}
        )"""


def merge_snapshots(
    snapshots_df: DataFrame,
    table: str,
    key: Sequence[str],
    taken_at: str,
    tracked: Sequence[str],
) -> None:
    """Merge one or more snapshots, each with one row per key, into an SCD Type 2 table in ``taken_at`` order.

    Each version is valid from ``valid_from`` to ``valid_to``, which is null for the current version. A new version is
    created only when a tracked column changes; a key missing from a snapshot keeps its current version. Rows that are
    not newer than their key's current version are ignored, so the merge is idempotent.

    The table is partitioned by ``valid_to``, so previously closed versions are neither read nor rewritten.
    """
    spark = snapshots_df.sparkSession
    valid_to_type = snapshots_df.schema[taken_at].dataType
    value_cols = [name for name in snapshots_df.columns if name not in (*key, taken_at)]
    incoming_df = snapshots_df.select(
        *key, col(taken_at).alias("valid_from"), *value_cols
    )
    create_table(
        spark,
        table,
        incoming_df.withColumn("valid_to", lit(None).cast(valid_to_type)).schema,
        ["valid_to"],
    )
    is_current = col("valid_to").isNull()
    current_df = (
        read_table(spark, table)
        .filter(is_current)
        .select(*incoming_df.columns, col("valid_from").alias("_opened"))
    )

    # Each key has one row per snapshot here, so the window partitions stay small.
    version_window = Window.partitionBy(*key).orderBy("valid_from")
    current_start = F.max("_opened").over(Window.partitionBy(*key))
    tracked_values = struct(*tracked)
    versions_df = (
        current_df.unionByName(incoming_df, allowMissingColumns=True)
        .withColumn(
            "_counts",
            col("_opened").isNotNull()
            | coalesce(col("valid_from") > current_start, lit(True)),
        )
        .filter("_counts")
        .withColumn(
            "_changed",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(version_window)),
        )
        .filter("_changed")
        .select(
            *incoming_df.columns,
            lead("valid_from").over(version_window).alias("valid_to"),
        )
    )
    replace_where(checkpoint(versions_df), table, is_current)


def purge_expired(
    spark: SparkSession,
    table: str,
    ts: str,
    by: Sequence[str],
    days_to_keep: Mapping[tuple, int],
    as_of: datetime,
) -> None:
    """Delete rows older than the retention period for their ``by`` values. Rows without one are kept indefinitely."""
    expiry_conditions = [
        equals_all(dict(zip(by, values, strict=True)))
        & (col(ts) < literal(as_of - timedelta(days)))
        for values, days in days_to_keep.items()
    ]
    delete_where(spark, table, any_of(expiry_conditions))
