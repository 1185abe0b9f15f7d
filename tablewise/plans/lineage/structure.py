"""Reports on asset graph structure and asset selections."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewise.datasets import load_tables
from tablewise.operators.graph import longest_path_levels, transitive_closure
from tablewise.operators.joins import combine_key_sets, union_all
from tablewise.operators.lineage import selection
from tablewise.session import run_concurrently


def _load_asset_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    assets, deps = load_tables(spark, data_dir, "asset_nodes", "asset_deps")
    return assets, selection.asset_links(assets, deps)


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ancestor-descendant pair of assets with its shortest path length."""
    _, edges = _load_asset_graph(spark, data_dir)
    return transitive_closure(edges).withColumnsRenamed(
        {"source": "ancestor", "target": "descendant"}
    )


def topological_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign build levels so that each asset depends only on lower levels. Fails if the graph has a cycle."""
    assets, edges = _load_asset_graph(spark, data_dir)
    levels = longest_path_levels(assets.selectExpr("asset_key AS node"), edges)
    return levels.withColumnsRenamed({"node": "asset_key", "level": "build_level"})


def asset_selection(
    spark: SparkSession,
    data_dir: str,
    prefixes: Collection[str] = ("core", "finance"),
    group: str = "reports",
    depth: int = 2,
) -> DataFrame:
    """Select the assets downstream of ``prefixes`` and the assets upstream of ``group``.

    The result also includes their union, intersection and difference, and the upstream selection expanded with its
    neighbors (assets that are produced together).
    """
    assets, edges = _load_asset_graph(spark, data_dir)
    prefix_assets = selection.select_assets(assets, prefixes=prefixes)
    group_assets = selection.select_assets(assets, groups=[group])
    downstream, upstream = run_concurrently(
        spark,
        lambda: selection.downstream_of(prefix_assets, edges),
        lambda: selection.upstream_of(
            group_assets, edges, assets, depth, include_self=False
        ),
    )
    selections = {
        "downstream": downstream,
        "upstream": upstream,
        **{
            name: combine_key_sets(downstream, upstream, name)
            for name in ("union", "intersection", "difference")
        },
        "with_neighbors": selection.with_neighbors(upstream, assets),
    }
    return union_all(
        df.select(lit(name).alias("selection"), "asset_key")
        for name, df in selections.items()
    )


def selection_roots_and_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the roots and sinks of each asset group in the lineage graph."""
    assets, edges = _load_asset_graph(spark, data_dir)
    group_assets = assets.filter("NOT is_source AND group_name IS NOT NULL").select(
        "asset_key", "group_name"
    )
    return selection.roots_and_sinks(group_assets, edges, by="group_name")
