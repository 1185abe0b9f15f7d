"""Select assets by name and by lineage. A selection is a DataFrame with a single ``asset_key`` column."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tablewise.functions.text import has_any_path_prefix
from tablewise.operators.graph import shortest_path_costs
from tablewise.operators.joins import combine_key_sets


def declared_edges(assets: DataFrame, deps: DataFrame) -> DataFrame:
    """Return the ``child`` and ``parent`` of each edge between declared assets, with flags for the parent's type."""
    parents = assets.selectExpr(
        "asset_key AS parent",
        "is_source AS parent_is_source",
        "NOT is_source OR is_observable AS parent_has_records",
    )
    children = assets.selectExpr("asset_key AS child")
    return (
        deps.select("child", "parent")
        .join(children, "child", "left_semi")
        .join(parents, "parent")
    )


def asset_links(assets: DataFrame, deps: DataFrame) -> DataFrame:
    """Return the lineage as links from parent (``source``) to child (``target``), excluding self-loops."""
    return (
        declared_edges(assets, deps)
        .filter("child != parent")
        .selectExpr("parent AS source", "child AS target")
    )


def select_assets(
    assets: DataFrame,
    keys: Collection[str] = (),
    groups: Collection[str] = (),
    prefixes: Collection[str] = (),
    include_sources: bool = False,
) -> DataFrame:
    """Select the assets that match any of the given keys, groups or path prefixes."""
    key = col("asset_key")
    is_match = (
        key.isin(list(keys))
        | col("group_name").isin(list(groups))
        | has_any_path_prefix(key, prefixes)
    )
    return assets.filter(
        is_match if include_sources else is_match & ~col("is_source")
    ).select("asset_key")


def downstream_of(
    selection: DataFrame,
    links: DataFrame,
    depth: int | None = None,
    include_self: bool = True,
) -> DataFrame:
    """Return a selection and its descendants, optionally limited to ``depth`` hops.

    If ``include_self`` is false, all selected assets are excluded, even those downstream of another selected asset.
    """
    seeds = selection.selectExpr("asset_key AS node", "0 AS cost")
    reached = shortest_path_costs(
        seeds, links.withColumn("cost", lit(1)), max_steps=depth
    )
    return (reached if include_self else reached.filter("cost > 0")).selectExpr(
        "node AS asset_key"
    )


def upstream_of(
    selection: DataFrame,
    links: DataFrame,
    assets: DataFrame,
    depth: int | None = None,
    include_self: bool = True,
) -> DataFrame:
    """Like ``downstream_of``, but for ancestors. Source assets are excluded because they cannot be materialized."""
    ancestors = downstream_of(
        selection,
        links.selectExpr("target AS source", "source AS target"),
        depth,
        include_self,
    )
    return ancestors.join(assets.filter("is_source"), "asset_key", "left_anti")


def with_neighbors(selection: DataFrame, assets: DataFrame) -> DataFrame:
    """Expand a selection with every asset produced by the same op as one of its members."""
    ops = (
        assets.join(selection, "asset_key", "left_semi")
        .select("op_name")
        .dropna()
        .distinct()
    )
    neighbors = (
        assets.filter("NOT is_source")
        .join(ops, "op_name", "left_semi")
        .select("asset_key")
    )
    return combine_key_sets(selection, neighbors, "union")


def roots_and_sinks(members: DataFrame, links: DataFrame, by: str) -> DataFrame:
    """Add ``is_root`` and ``is_sink`` flags to the members of each selection, identified by the ``by`` column.

    A root has no other member among its ancestors and a sink has none among its descendants, including paths through
    assets outside the selection. A single traversal covers all selections and both directions.
    """
    bidirectional_links = links.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (downward, start, finish)"
    ).selectExpr(
        "struct(start AS asset_key, downward) AS source",
        "struct(finish AS asset_key, downward) AS target",
        "0 AS cost",
    )
    first_hops = members.join(
        bidirectional_links, col("asset_key") == col("source.asset_key")
    )
    reached = shortest_path_costs(
        first_hops.selectExpr("target AS node", by, "cost").distinct(),
        bidirectional_links,
        labels=[by],
    )
    flags = reached.groupBy("node.asset_key", by).agg(
        expr("NOT bool_or(node.downward) AS is_root"),
        expr("bool_and(node.downward) AS is_sink"),
    )
    return members.join(flags, ["asset_key", by], "left").fillna(
        True, subset=["is_root", "is_sink"]
    )
