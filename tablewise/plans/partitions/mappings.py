"""Partition mappings for each kind of lineage edge. The same rows support upstream and downstream lookups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewise.datasets import load, load_tables
from tablewise.operators.partitions import mappings
from tablewise.operators.partitions.spine import partitions
from tablewise.plans import AS_OF
from tablewise.sources.outputs import publish_output

_TIME_TO_TIME = (
    "kind = 'by_dimension' AND child_shape = 'time' AND parent_shape = 'time'"
)
_HAS_OFFSET = "(start_shift != 0 OR end_shift != 0)"


def _load_edges(spark: SparkSession, data_dir: str, condition: str) -> DataFrame:
    return mappings.enrich_edges(
        *load_tables(spark, data_dir, "asset_nodes", "asset_deps")
    ).filter(condition)


def map_time_windows(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Map each downstream window to the upstream windows it overlaps.

    Edges with mismatched time zones are rejected and written to ``output``.
    """
    edges, rejected = mappings.split_by_zone(
        _load_edges(spark, data_dir, f"{_TIME_TO_TIME} AND NOT {_HAS_OFFSET}")
    )
    publish_output(rejected, output, "rejected_edges")
    return mappings.window_overlaps(edges, as_of)


def map_offset_windows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Map each downstream window to its lagged or sliding range of upstream windows, including self-dependencies."""
    edges = _load_edges(spark, data_dir, f"{_TIME_TO_TIME} AND {_HAS_OFFSET}")
    return mappings.rule_based_partition_pairs(edges, as_of).drop("kind")


def map_fixed_partitions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the partition pairs for edges with an ``identity``, ``all``, ``last`` or ``specific`` mapping."""
    edges = _load_edges(
        spark, data_dir, "kind IN ('identity', 'all', 'last', 'specific')"
    )
    return mappings.partition_pairs(
        edges, partitions(load(spark, data_dir, "asset_nodes"), as_of), as_of
    )


def map_static_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the many-to-many static partition pairs, flagging whether both keys of each pair exist."""
    edges = _load_edges(
        spark,
        data_dir,
        "kind = 'by_dimension' AND child_shape = 'static' AND parent_shape = 'static'",
    )
    return mappings.static_key_pairs(edges)


def map_dimension_partitions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Map partitions by dimension for edges whose parent or child asset is two-dimensional."""
    edges = _load_edges(
        spark,
        data_dir,
        "kind = 'by_dimension' AND 'two_dimensional' IN (child_shape, parent_shape)",
    )
    return mappings.rule_based_partition_pairs(edges, as_of).drop("kind")
