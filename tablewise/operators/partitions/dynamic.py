"""Dynamic partitions, whose keys are added and deleted by sensor requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct

from tablewise.operators.joins import join_groups
from tablewise.operators.running import number_rows
from tablewise.session import checkpoint

_REGISTRY_KEY_COLUMNS = ["partitions_def", "partition_key"]


def partition_requests(ticks: DataFrame) -> DataFrame:
    """Return the valid ADD and DELETE requests from successful ticks. ``tick_id``, then ``pos``, gives their order."""
    return (
        ticks.filter("status = 'SUCCESS'")
        .select(col("id").alias("tick_id"), posexplode("partition_requests"))
        .select("tick_id", "pos", "col.*")
        .dropna(subset=_REGISTRY_KEY_COLUMNS)
        .filter("request_type IN ('ADD', 'DELETE')")
    )


def apply_requests(requests: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Apply requests and return each active key with its ``ordinal`` and the tick and position that added it.

    ADD appends a key unless it already exists; DELETE removes it. A key is therefore active if an ADD follows its last
    DELETE, and the first such ADD determines its order, so no replay is needed. ``registry`` is a previous result.
    """
    if registry is not None:
        previous_adds = registry.selectExpr(
            *_REGISTRY_KEY_COLUMNS,
            "added_by AS tick_id",
            "added_at AS pos",
            "'ADD' AS request_type"
        )
        requests = requests.unionByName(previous_adds)
    requests = requests.withColumn("_turn", struct("tick_id", "pos"))
    latest_deletes = (
        requests.filter("request_type = 'DELETE'")
        .groupBy(*_REGISTRY_KEY_COLUMNS)
        .agg(F.max("_turn").alias("_deleted"))
    )
    active_keys = (
        join_groups(
            requests.filter("request_type = 'ADD'"),
            latest_deletes,
            _REGISTRY_KEY_COLUMNS,
            "left",
        )
        .filter("_deleted IS NULL OR _turn > _deleted")
        .groupBy(*_REGISTRY_KEY_COLUMNS)
        .agg(F.min("_turn").alias("_turn"))
        .selectExpr(
            *_REGISTRY_KEY_COLUMNS, "_turn.tick_id AS added_by", "_turn.pos AS added_at"
        )
    )
    numbered = number_rows(
        checkpoint(active_keys),
        ["added_by", "added_at"],
        "ordinal",
        by=["partitions_def"],
    )
    return numbered.select(
        *_REGISTRY_KEY_COLUMNS, col("ordinal").cast("int"), "added_by", "added_at"
    )
