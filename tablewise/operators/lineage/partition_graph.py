"""Partition-level lineage for queries that evaluate each partition individually, such as staleness checks.

A node is a block of an asset's partitions; a single partition is a block of size one. Partitions link to the larger
blocks that contain them, and blocks link to the partitions that read them. If n partitions, across any number of
assets, read the same m partitions, this takes m + n links instead of m * n.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, struct

from tablewise.operators.graph import shortest_path_costs
from tablewise.operators.history.events import (
    MATERIALIZATION,
    OBSERVATION,
    asset_events,
)
from tablewise.operators.joins import enrich_join, join_groups
from tablewise.operators.layout import spread_out
from tablewise.operators.partitions.mappings import (
    BLOCK_COLUMNS,
    enrich_edges,
    key_based_reads,
    rule_based_reads,
)
from tablewise.operators.partitions.spine import PARTITION, PARTITIONED, partitions
from tablewise.session import checkpoint, run_concurrently

CELL_COLUMNS = [*PARTITION, "window_no", "static_no"]


def partition_node(asset_col: str = "asset_key", scope: Sequence[str] = ()) -> Column:
    """Build the partition node for a row's ``window_no`` and ``static_no``. Each ``scope`` forms a separate graph."""
    bounds = zip(["window_no", "window_no", "static_no", "static_no"], BLOCK_COLUMNS)
    return struct(
        *scope,
        col(asset_col).alias("asset_key"),
        *[col(index_col).alias(bound) for index_col, bound in bounds],
    )


def partition_links(reads: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build graph links from ``reads``: block to reader with ``cost`` 1, member partition to block with ``cost`` 0."""
    block = struct(*scope, col("parent").alias("asset_key"), *BLOCK_COLUMNS)
    read_links = checkpoint(
        reads.select(
            block.alias("source"), partition_node("child", scope).alias("target")
        )
    )
    read_links = read_links.withColumn(
        "self_dependent", expr("source.asset_key = target.asset_key")
    )
    membership_links = (
        read_links.filter(
            "source.first_window < source.last_window OR source.first_static < source.last_static"
        )
        .groupBy(col("source").alias("target"))
        .agg(bool_or("self_dependent").alias("self_dependent"))
        .transform(spread_out, ["target"])
        .selectExpr(
            "*",
            "target.*",
            "explode(sequence(target.first_window, target.last_window)) AS window_no",
        )
        .selectExpr("*", "explode(sequence(first_static, last_static)) AS static_no")
        .select(
            partition_node(scope=scope).alias("source"),
            "target",
            "self_dependent",
            lit(0).alias("cost"),
        )
    )
    return read_links.withColumn("cost", lit(1)).unionByName(membership_links)


def downstream_distances(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Return the seeds and every ``node`` downstream of them, each with its shortest ``distance`` in read links."""
    reachable = shortest_path_costs(
        seeds.selectExpr("node", "0 AS cost"), links, chains=col("self_dependent")
    )
    return reachable.withColumnRenamed("cost", "distance")


def latest_records(writes: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the latest ``record_id`` per partition. All events of an unpartitioned asset map to a null key."""
    latest_per_key = writes.groupBy(*PARTITION).agg(F.max("id").alias("record_id"))
    flagged = join_groups(
        latest_per_key,
        assets.selectExpr("asset_key", f"{PARTITIONED} AS _partitioned"),
        ["asset_key"],
    )
    normalized_key = expr("IF(_partitioned, partition_key, NULL) AS partition_key")
    return flagged.groupBy("asset_key", normalized_key).agg(
        F.max("record_id").alias("record_id")
    )


def _build_partition_graph(
    writes: DataFrame,
    assets: DataFrame,
    deps: DataFrame,
    as_of: datetime,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return all partitions, each with its ``node`` and latest write's ``record_id``, and the links between them."""

    def build_nodes() -> DataFrame:
        with_records = join_groups(
            partitions(assets, as_of, keep),
            latest_records(writes, assets),
            PARTITION,
            "left",
        )
        return checkpoint(
            with_records.select(*CELL_COLUMNS, "record_id", *keep)
        ).withColumn("node", partition_node())

    edges = enrich_edges(assets, deps)
    nodes, reads = run_concurrently(
        assets.sparkSession, build_nodes, lambda: rule_based_reads(edges, as_of)
    )
    return nodes, partition_links(reads.union(key_based_reads(edges, nodes)))


def unreconciled_partitions(
    log: DataFrame, assets: DataFrame, deps: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the non-source partitions that need to be materialized, each with the first ``reason`` that applies.

    In order: the partition is ``missing``, an input partition was written after it (``parent_newer``), an input source
    was observed after it (``source_newer``), or an input partition is itself unreconciled (``parent_unreconciled``).
    """
    events = asset_events(log, assets, MATERIALIZATION, OBSERVATION)
    is_write = col("event_type") == MATERIALIZATION
    latest_observations = (
        events.filter(~is_write)
        .groupBy("asset_key")
        .agg(F.max("id").alias("observation_id"))
    )
    enriched_assets = assets.join(latest_observations, "asset_key", "left")
    source_columns = ["is_source", "is_observable", "observation_id"]
    nodes, links = _build_partition_graph(
        events.filter(is_write), enriched_assets, deps, as_of, keep=source_columns
    )
    with_reasons = checkpoint(_direct_reasons(nodes, links))
    directly_stale = with_reasons.filter("reason IS NOT NULL")
    candidates = with_reasons.filter("reason IS NULL")

    # Only partitions without a reason need visiting, so start one link downstream of the directly stale ones.
    candidate_reads = links.filter("cost = 1").join(
        candidates.selectExpr("node AS target"), "target", "left_semi"
    )
    candidate_links = candidate_reads.unionByName(links.filter("cost = 0"))
    labeled_links = checkpoint(
        enrich_join(
            candidate_links,
            directly_stale.selectExpr("node AS source", "reason"),
            ["source"],
            "left",
        )
    )
    seeds = (
        labeled_links.filter("reason IS NOT NULL")
        .selectExpr("target AS node")
        .distinct()
    )
    reachable = downstream_distances(
        seeds, labeled_links.filter("reason IS NULL").drop("reason")
    )
    transitively_stale = candidates.join(reachable, "node", "left_semi").withColumn(
        "reason", lit("parent_unreconciled")
    )
    return directly_stale.unionByName(transitively_stale).drop("node")


def _direct_reasons(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each non-source partition with its ``reason``, if any, considering only itself and its direct inputs."""

    def propagate_latest_ids(
        selected_links: DataFrame, event_ids: DataFrame
    ) -> DataFrame:
        incoming = enrich_join(
            selected_links, event_ids.withColumnRenamed("node", "source"), ["source"]
        )
        max_ids = [F.max(name).alias(name) for name in ("written", "observed")]
        return incoming.groupBy(col("target").alias("node")).agg(*max_ids)

    partition_event_ids = nodes.selectExpr(
        "node",
        "IF(is_source, NULL, record_id) AS written",
        "IF(is_source AND is_observable, observation_id, NULL) AS observed",
    ).dropna(how="all", subset=["written", "observed"])
    block_event_ids = partition_event_ids.union(
        checkpoint(propagate_latest_ids(links.filter("cost = 0"), partition_event_ids))
    )
    latest_input_ids = propagate_latest_ids(links.filter("cost = 1"), block_event_ids)
    reason = """CASE WHEN record_id IS NULL THEN 'missing' WHEN written > record_id THEN 'parent_newer'
        WHEN observed > record_id THEN 'source_newer' END AS reason"""
    return (
        nodes.filter("NOT is_source")
        .join(latest_input_ids, "node", "left")
        .selectExpr("node", *PARTITION, reason)
    )
