"""Check whether each asset's latest record is up to date with its code, its dependencies and their data.

Source assets, partitioned assets and everything downstream of a partitioned asset are never stale.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, max_by, when

from tablewise.operators.graph import shortest_path_costs
from tablewise.operators.history.events import (
    MATERIALIZATION,
    OBSERVATION,
    asset_events,
)
from tablewise.operators.history.tags import (
    CODE_VERSION,
    DATA_VERSION,
    INPUT_VERSION_PREFIX,
    current_tags,
    tag_key_suffix,
    tag_columns,
)
from tablewise.operators.joins import union_all
from tablewise.operators.lineage.selection import declared_edges
from tablewise.operators.partitions.spine import PARTITIONED
from tablewise.session import checkpoint, run_concurrently

# Default data versions for a record without a version tag and for a never-materialized asset, respectively.
INITIAL_VERSION = "INITIAL"
NO_VERSION = "NULL"

_DEPENDENCY_COLUMNS = ["asset_key", "dependency"]


@dataclass(frozen=True)
class Staleness:
    """The ``statuses`` of all assets (MISSING, STALE or FRESH), and the ``causes`` for each stale asset."""

    statuses: DataFrame
    causes: DataFrame


def assess_staleness(
    log: DataFrame, event_tags: DataFrame, assets: DataFrame, deps: DataFrame
) -> Staleness:
    """Compare each asset's latest record with its current code and parents, then propagate staleness downstream."""
    records, edges = run_concurrently(
        log.sparkSession,
        lambda: _latest_records(log, assets),
        lambda: checkpoint(
            declared_edges(assets, deps).selectExpr(
                "child AS asset_key", "parent AS dependency"
            )
        ),
    )
    tags = checkpoint(
        event_tags.join(records.select("event_id").dropna(), "event_id", "left_semi")
    )
    records = checkpoint(_with_versions(records, tags))
    materialized = records.filter("NOT is_source AND event_id IS NOT NULL")
    direct_causes = checkpoint(_direct_causes(materialized, records, tags, edges))
    stale = checkpoint(_stale_assets(direct_causes, materialized, records, edges))

    inherited_causes = edges.join(
        stale.selectExpr("asset_key AS dependency"), "dependency", "left_semi"
    )
    local_causes = direct_causes.join(
        inherited_causes, _DEPENDENCY_COLUMNS, "left_anti"
    )
    all_causes = local_causes.unionByName(
        inherited_causes.withColumn("reason", lit("stale_parent"))
    )
    category = """CASE WHEN reason = 'code_changed' THEN 'CODE' WHEN reason IN ('added', 'removed') THEN 'DEPENDENCIES'
        ELSE 'DATA' END AS category"""
    status = "CASE WHEN _stale THEN 'STALE' WHEN is_source OR event_id IS NOT NULL THEN 'FRESH' ELSE 'MISSING' END"
    flagged = records.join(stale.withColumn("_stale", lit(True)), "asset_key", "left")
    return Staleness(
        statuses=flagged.select("asset_key", expr(status).alias("status")),
        causes=all_causes.join(stale, "asset_key", "left_semi").selectExpr(
            *_DEPENDENCY_COLUMNS, category, "reason"
        ),
    )


def root_causes(causes: DataFrame) -> DataFrame:
    """Trace each stale asset through its stale parents to its distinct root causes.

    ``root_asset`` is where the change originated: the parent with new data, or else the asset whose own code or
    dependencies changed. ``depth`` is the shortest path length from that asset.
    """
    is_parent_change = "reason IN ('new_version', 'newer_record')"
    seeds = causes.filter("reason != 'stale_parent'").selectExpr(
        "asset_key AS node",
        f"IF({is_parent_change}, dependency, asset_key) AS root_asset",
        "category",
        "reason",
        f"IF({is_parent_change}, NULL, dependency) AS dependency",
        f"IF({is_parent_change}, 1, 0) AS cost",
    )
    links = causes.filter("reason = 'stale_parent'").selectExpr(
        "dependency AS source", "asset_key AS target", "1 AS cost"
    )
    cause_columns = ["root_asset", "category", "reason", "dependency"]
    return shortest_path_costs(seeds, links, labels=cause_columns).selectExpr(
        "node AS asset_key", *cause_columns, "cost AS depth"
    )


def _latest_records(log: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each asset with the ``event_id`` and ``ts`` of its latest materialization (observation for sources)."""
    latest = (
        asset_events(log, assets, MATERIALIZATION, OBSERVATION)
        .groupBy("asset_key", "event_type")
        .agg(F.max("id").alias("event_id"), max_by("ts", "id").alias("ts"))
    )
    record_type = (
        when(col("is_source"), OBSERVATION)
        .otherwise(MATERIALIZATION)
        .alias("event_type")
    )
    nodes = assets.select(
        "asset_key",
        "is_source",
        "code_version",
        expr(PARTITIONED).alias("partitioned"),
        record_type,
    )
    return checkpoint(
        nodes.join(latest, ["asset_key", "event_type"], "left").drop("event_type")
    )


def _with_versions(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Add each record's data ``version`` and, if it has provenance, its code version as ``built_with``."""
    versions = tag_columns(
        tags, "event_id", {"version": DATA_VERSION, "built_with": CODE_VERSION}
    )
    default = when(
        col("is_source") | col("event_id").isNotNull(), INITIAL_VERSION
    ).otherwise(NO_VERSION)
    return records.join(versions, "event_id", "left").withColumn(
        "version", coalesce("version", default)
    )


def _direct_causes(
    materialized: DataFrame, records: DataFrame, tags: DataFrame, edges: DataFrame
) -> DataFrame:
    """Find the causes that do not depend on upstream staleness, comparing timestamps if provenance is missing."""
    inputs = current_tags(
        tags.filter(col("tag_key").startswith(INPUT_VERSION_PREFIX)), "event_id"
    )
    inputs = inputs.join(
        materialized.select("event_id", "asset_key"), "event_id"
    ).select(
        "asset_key",
        tag_key_suffix(INPUT_VERSION_PREFIX).alias("dependency"),
        col("tag_value").alias("version_read"),
    )
    parents = records.selectExpr(
        "asset_key AS dependency", "struct(is_source, event_id, ts, version) AS parent"
    )
    joined = (
        edges.join(parents, "dependency")
        .join(inputs, _DEPENDENCY_COLUMNS, "full")
        .join(materialized, "asset_key")
    )
    reason = """CASE
        WHEN built_with IS NOT NULL THEN CASE
            WHEN parent IS NULL THEN 'removed'
            WHEN version_read IS NULL THEN 'added'
            WHEN version_read != parent.version THEN 'new_version' END
        WHEN NOT parent.is_source THEN CASE
            WHEN parent.event_id IS NULL THEN 'new_input'
            WHEN parent.ts > ts THEN 'newer_record' END
    END AS reason"""
    code_changes = materialized.filter(
        "code_version != '' AND code_version != built_with"
    )
    dependency_causes = joined.selectExpr(*_DEPENDENCY_COLUMNS, reason).filter(
        "reason IS NOT NULL"
    )
    return union_all(
        [
            dependency_causes,
            code_changes.selectExpr("asset_key", "'code_changed' AS reason"),
        ]
    )


def _stale_assets(
    direct_causes: DataFrame,
    materialized: DataFrame,
    records: DataFrame,
    edges: DataFrame,
) -> DataFrame:
    """Find stale assets in one traversal, propagating staleness to materialized children and exemption to all."""
    seed_groups = [(direct_causes, False), (records.filter("partitioned"), True)]
    seeds = union_all(
        assets.select("asset_key", lit(exempt).alias("exempt"))
        for assets, exempt in seed_groups
    )
    edge_groups = [
        (edges.join(materialized, "asset_key", "left_semi"), False),
        (edges, True),
    ]
    links = union_all(
        group.withColumn("exempt", lit(exempt)) for group, exempt in edge_groups
    ).selectExpr(
        "struct(dependency AS asset_key, exempt) AS source",
        "struct(asset_key, exempt) AS target",
        "0 AS cost",
    )
    reached = shortest_path_costs(
        seeds.distinct().selectExpr("struct(asset_key, exempt) AS node", "0 AS cost"),
        links,
    )
    flags = reached.groupBy("node.asset_key").agg(
        bool_or("node.exempt").alias("exempt")
    )
    return flags.filter("NOT exempt").select("asset_key")
