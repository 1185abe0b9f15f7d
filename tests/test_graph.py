"""Tests for graph traversals against brute-force results, and for asset selection on a small lineage graph."""

import math
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from tablewise.operators import graph
from tablewise.operators.lineage import selection
from tests.support import assert_rows_equal, table

LINK_SCHEMA = "source INT, target INT, cost INT"
NODES = range(30)


def random_links(seed, cyclic):
    rng = Random(seed)
    pairs = {
        (node, node + rng.randint(-2 if cyclic else 0, 4))
        for node in NODES
        for _ in range(2)
    }
    return [(source, target, 1) for source, target in pairs if target in NODES]


def all_pairs_distances(edges):
    distance = {(a, b): 0 if a == b else math.inf for a, b in product(NODES, NODES)}
    distance |= {
        (source, target): cost for source, target, cost in edges if source != target
    }
    for via, a, b in product(NODES, NODES, NODES):
        distance[a, b] = min(distance[a, b], distance[a, via] + distance[via, b])
    return [(a, b, length) for (a, b), length in distance.items() if length < math.inf]


def test_transitive_closure_of_cyclic_graph(spark):
    edges = random_links(1, cyclic=True)
    expected = [path for path in all_pairs_distances(edges) if path[0] != path[1]]
    assert_rows_equal(
        graph.transitive_closure(table(spark, LINK_SCHEMA, edges)), expected
    )


@pytest.mark.parametrize("max_steps", [None, 0, 5])
def test_shortest_paths_are_computed_independently_per_label(
    spark, at_any_size, max_steps
):
    edges = random_links(2, cyclic=True)
    seeds = table(
        spark, "node INT, origin INT, cost INT", [(0, 0, 0), (0, 0, 0), (7, 7, 0)]
    )
    costs_df = graph.shortest_path_costs(
        seeds, table(spark, LINK_SCHEMA, edges), ["origin"], max_steps
    )
    limit = math.inf if max_steps is None else max_steps
    assert_rows_equal(
        costs_df,
        [
            (b, a, length)
            for a, b, length in all_pairs_distances(edges)
            if a in (0, 7) and length <= limit
        ],
    )


def test_shortest_paths_on_long_chain_converge_in_few_iterations(spark, monkeypatch):
    sweep_calls, original_sweep = [], graph._sweep
    monkeypatch.setattr(
        graph, "_sweep", lambda *args: sweep_calls.append(None) or original_sweep(*args)
    )
    chain = table(spark, LINK_SCHEMA, [(node, node + 1, 1) for node in range(600)])
    costs_df = graph.shortest_path_costs(
        table(spark, "node INT, cost INT", [(0, 0)]), chain
    )
    assert_rows_equal(costs_df, [(node, node) for node in range(601)])
    assert len(sweep_calls) < 16


def test_deep_traversal_terminates_without_useful_shortcuts(spark):
    chain = table(spark, LINK_SCHEMA, [(node, node + 1, 1) for node in range(40)])
    costs_df = graph.shortest_path_costs(
        table(spark, "node INT, cost INT", [(0, 0)]), chain, chains=col("source") < 3
    )
    assert_rows_equal(costs_df, [(node, node) for node in range(41)])


def test_levels_equal_longest_path_lengths(spark):
    edges, levels = random_links(3, cyclic=False), {}
    for node in NODES:
        levels[node] = max(
            (
                levels[source] + 1
                for source, target, _ in edges
                if target == node != source
            ),
            default=0,
        )
    nodes = table(spark, "node INT", [(node,) for node in NODES])
    assert_rows_equal(
        graph.longest_path_levels(nodes, table(spark, LINK_SCHEMA, edges)),
        levels.items(),
    )


@pytest.mark.parametrize("length, skips", [(2000, []), (50, [2, 5])])
def test_levels_on_long_path_converge_in_few_iterations_despite_shorter_paths(
    spark, monkeypatch, length, skips
):
    sweep_calls = []
    original_sweep = graph._sweep
    nodes = Random(0).sample(range(length + 1), length + 1)
    monkeypatch.setattr(
        graph, "_sweep", lambda *args: sweep_calls.append(None) or original_sweep(*args)
    )
    edges = table(
        spark,
        LINK_SCHEMA,
        [(*pair, 1) for skip in (1, *skips) for pair in zip(nodes, nodes[skip:])],
    )
    assert_rows_equal(
        graph.longest_path_levels(table(spark, "node INT", zip(nodes)), edges),
        zip(nodes, range(length + 1)),
    )
    assert len(sweep_calls) <= 6 + math.log2(length)


@pytest.mark.parametrize("length", [3, 60])
def test_longest_path_levels_raises_on_cycle(spark, length):
    edges = table(
        spark,
        LINK_SCHEMA,
        [*((node, node + 1, 1) for node in range(length)), (length, length - 2, 1)],
    )
    with pytest.raises(graph.CycleError):
        graph.longest_path_levels(
            table(spark, "node INT", zip(range(length + 1))), edges
        )


@pytest.fixture
def bakery(spark):
    edges = [
        ("field", "grain"),
        ("grain", "flour"),
        ("grain", "malt"),
        ("flour", "dough"),
        ("dough", "bread"),
    ]
    edges += [("malt", "bread"), ("dough", "dough"), ("undeclared", "bread")]
    names = ["field", "grain", "flour", "malt", "dough", "bread", "bran"]
    ops = {"flour": "mill", "bran": "mill"}
    assets = table(
        spark,
        "asset_nodes",
        [
            {"asset_key": n, "is_source": n == "field", "op_name": ops.get(n)}
            for n in names
        ],
    )
    deps = table(
        spark,
        "asset_deps",
        [{"parent": parent, "child": child} for parent, child in edges],
    )
    return assets, selection.asset_links(assets, deps)


def keys(selected_df):
    return sorted(row.asset_key for row in selected_df.collect())


def test_selects_assets_by_lineage(bakery):
    assets, edges = bakery
    selected_df = selection.select_assets(assets, keys=["flour", "dough", "field"])
    assert keys(selection.upstream_of(selected_df, edges, assets)) == [
        "dough",
        "flour",
        "grain",
    ]
    assert keys(
        selection.downstream_of(selected_df, edges, depth=1, include_self=False)
    ) == ["bread"]
    assert keys(selection.with_neighbors(selected_df, assets)) == [
        "bran",
        "dough",
        "flour",
    ]


def test_roots_and_sinks_traverses_unselected_assets(spark, bakery):
    members = table(
        spark,
        "asset_key STRING, choice INT",
        [("grain", 1), ("bread", 1), ("dough", 2), ("malt", 2)],
    )
    expected = [
        ("grain", 1, True, False),
        ("bread", 1, False, True),
        ("dough", 2, True, True),
        ("malt", 2, True, True),
    ]
    assert_rows_equal(selection.roots_and_sinks(members, bakery[1], "choice"), expected)
