"""Metric series built from arbitrary numeric metadata entries on materializations and observations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tablewise.functions.json_text import parse_json_number_map
from tablewise.operators.history.events import (
    MATERIALIZATION,
    OBSERVATION,
    asset_events,
)
from tablewise.operators.joins import enrich_join, measured_checkpoint, never_broadcast
from tablewise.operators.partitions.spine import PARTITION, PARTITIONED, partitions
from tablewise.operators.ranking import latest_per_key
from tablewise.operators.running import number_rows
from tablewise.session import checkpoint

_POINT_COLUMNS = [*PARTITION, "point_no", "event_id", "metrics"]


def metric_series(log: DataFrame, assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``metric_value`` per asset, ``label`` and point, with the series' ``min_value`` and ``max_value``.

    An asset has a series for every label in any of its ``metric_points``. Points missing a label get a null value.
    """
    points = checkpoint(metric_points(log, assets, as_of))
    values = points.select("asset_key", explode("metrics").alias("label", "value"))
    min_max_aggs = F.min("value").alias("min_value"), F.max("value").alias("max_value")
    label_stats = measured_checkpoint(
        values.groupBy("asset_key", "label").agg(*min_max_aggs)
    )
    labelled_points = enrich_join(points, label_stats, ["asset_key"])
    value_exprs = ["metrics[label] AS metric_value", "min_value", "max_value"]
    return labelled_points.selectExpr(
        "asset_key", "label", "point_no", "partition_key", "event_id", *value_exprs
    )


def metric_points(log: DataFrame, assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return data points for assets with numeric metadata: a zero-based ``point_no``, an event and its ``metrics``.

    Unpartitioned assets have one point per materialization or observation, ordered by timestamp and ID. Partitioned
    assets have one per partition, using its latest materialization, falling back to its latest observation, then null.
    """
    columns = [
        *PARTITION,
        "ts",
        "id AS event_id",
        f"event_type = '{MATERIALIZATION}' AS is_write",
        "metrics",
    ]
    events = asset_events(log, assets, MATERIALIZATION, OBSERVATION)
    events = checkpoint(
        events.withColumn(
            "metrics", parse_json_number_map("body", "metadata")
        ).selectExpr(*columns)
    )
    assets_with_metrics = (
        events.filter("size(metrics) > 0").select("asset_key").distinct()
    )
    assets = measured_checkpoint(
        assets.join(assets_with_metrics, "asset_key", "left_semi")
    )
    events = enrich_join(
        events,
        assets.selectExpr("asset_key", f"{PARTITIONED} AS is_partitioned"),
        ["asset_key"],
    )

    time_points = number_rows(
        events.filter("NOT is_partitioned"),
        ["ts", "event_id"],
        "point_no",
        by=["asset_key"],
    )
    latest_events = latest_per_key(
        events.filter("is_partitioned"), PARTITION, ["is_write", "ts", "event_id"]
    )
    spine = partitions(assets.filter(PARTITIONED), as_of).withColumnRenamed(
        "ordinal", "point_no"
    )
    partition_points = spine.join(never_broadcast(latest_events), PARTITION, "left")
    return (
        time_points.withColumn("partition_key", lit(None))
        .select(_POINT_COLUMNS)
        .union(partition_points.select(_POINT_COLUMNS))
    )
