"""Iterative joins over directed graphs stored as edge tables with ``source`` and ``target`` columns.

Each step keeps one row per node, so multiple paths through a diamond add no extra work. Each iteration runs several
steps and checkpoints the result, which keeps query plans short and limits the cost of a lost executor to one iteration.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lit, struct

from tablewise.operators.joins import (
    SaltedFacts,
    enrich_join,
    fits_broadcast,
    measured_checkpoint,
    union_all,
)
from tablewise.session import checkpoint, interim_tables, observed_checkpoint

_Transform = Callable[[DataFrame], DataFrame]
_STEPS_PER_ITERATION = 4
_ITERATIONS_BEFORE_SHORTCUTS = 5
# Without a limit, shortcuts could keep doubling indefinitely around a cycle.
_MAX_DOUBLINGS = 24


class CycleError(ValueError):
    """Raised when a graph that must be acyclic contains a cycle."""


def shortest_path_costs(
    seeds: DataFrame,
    edges: DataFrame,
    labels: Sequence[str] = (),
    max_steps: int | None = None,
    chains: Column | None = None,
) -> DataFrame:
    """Compute the minimum cost from the seeds to each reachable node, as ``node``, the label columns and ``cost``.

    ``seeds`` has ``node``, the label columns and an initial ``cost``; each label propagates independently. ``edges``
    has ``source``, ``target`` and a non-negative ``cost``: use 1 to count hops, or 0 to propagate the minimum seed
    value unchanged. Cycles are allowed.

    Long-running searches add shortcut edges of doubling length, so a path of n edges takes about log n iterations.
    ``chains`` is an optional predicate that selects the edges known to form such paths.
    """
    edges = measured_checkpoint(edges.filter("source != target"))
    follow = _make_link_joiner(edges)
    keys = ["node", *labels]
    best = seeds.select(*keys, "cost", lit(True).alias("_open"))
    with interim_tables(edges.sparkSession, "shortcuts") as materialize:
        shortcuts = _generate_shortcuts(
            edges if chains is None else edges.filter(chains), materialize
        )
        for iteration in count():
            steps_taken = iteration * _STEPS_PER_ITERATION
            steps = (
                _STEPS_PER_ITERATION
                if max_steps is None
                else min(_STEPS_PER_ITERATION, max_steps - steps_taken)
            )
            best, n_open = _sweep(best, follow, keys, steps)
            if steps_taken + steps == max_steps or not n_open:
                break
            use_shortcuts = (
                max_steps is None and iteration + 1 >= _ITERATIONS_BEFORE_SHORTCUTS
            )
            if use_shortcuts and (shortcut_edges := next(shortcuts, None)) is not None:
                edges = union_all([edges, shortcut_edges])
                follow = _make_link_joiner(edges)
    return best.drop("_open")


def longest_path_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the ``level`` of each ``node``: the number of edges on the longest path ending at it.

    Shallow graphs converge in a few iterations. For deeper graphs, each further iteration is preceded by pointer
    doubling along the deepest parents, which takes log n joins for n edges. Levels never decrease and are always real
    path lengths, so they are final once an iteration ends without a change. Raises ``CycleError`` on a cycle.
    """
    follow = _make_link_joiner(
        measured_checkpoint(
            edges.filter("source != target").withColumn("cost", lit(-1))
        )
    )
    best = nodes.select("node", lit(0).alias("cost"), lit(True).alias("_open"))
    with interim_tables(edges.sparkSession, "levels") as materialize:
        for iteration in count(1):
            best, n_open = _sweep(best, follow, ["node"], _STEPS_PER_ITERATION)
            if not n_open:
                break
            if iteration >= _ITERATIONS_BEFORE_SHORTCUTS:
                best = _compute_forest_depths(best, follow, materialize)
    return best.select("node", (-col("cost")).alias("level"))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all reachable (``source``, ``target``) pairs, excluding self-pairs, with their ``distance`` in hops.

    Each iteration extends only the pairs at the current maximum distance, which doubles that distance.
    """
    paths = checkpoint(
        edges.filter("source != target").select(
            "source", "target", lit(1).alias("cost")
        )
    )
    max_distance = 1
    while not (longest_paths := paths.filter(col("cost") == max_distance)).isEmpty():
        extended = paths.unionByName(_compose_links(longest_paths, paths))
        paths = checkpoint(
            extended.groupBy("source", "target").agg(F.min("cost").alias("cost"))
        )
        max_distance *= 2
    return paths.withColumnRenamed("cost", "distance")


def _make_link_joiner(edges: DataFrame) -> _Transform:
    """Return a function that joins nodes to outgoing edges, broadcasting small edge tables or else salting hot keys."""
    outgoing = edges.selectExpr("source AS node", "target AS _next", "cost AS _toll")
    if fits_broadcast(edges):
        return lambda nodes: nodes.join(broadcast(outgoing), "node")
    return SaltedFacts(outgoing, ["node"]).join


def _sweep(
    best: DataFrame, follow: _Transform, keys: Sequence[str], steps: int
) -> tuple[DataFrame, int]:
    """Relax edges from the open nodes for ``steps`` steps, and return the updated costs and the open node count.

    Only nodes improved by the last step stay open.
    """
    frontier = best.filter("_open")
    candidates = [best.select(*keys, "cost", col("cost").alias("_followed"))]
    for step in range(1, steps + 1):
        by_target = follow(frontier).groupBy(col("_next").alias("node"), *keys[1:])
        frontier = by_target.agg(expr("min(cost + _toll) AS cost"))
        candidates.append(
            frontier.withColumn("_followed", col("cost")) if step < steps else frontier
        )
    aggregates = expr("min(cost) AS cost"), expr(
        "NOT min(cost) <=> min(_followed) AS _open"
    )
    best, metrics = observed_checkpoint(
        union_all(candidates).groupBy(*keys).agg(*aggregates), n_open=count_if("_open")
    )
    return best, metrics["n_open"]


def _compute_forest_depths(
    best: DataFrame, follow: _Transform, materialize: _Transform
) -> DataFrame:
    """Attach each node to its deepest known parent and compute its depth in that forest by pointer doubling.

    In a forest, every doubling resolves more nodes to their root. No progress means the chosen parents form a cycle.
    """
    deepest_parents = (
        follow(best)
        .groupBy("_next")
        .agg(F.min(struct("cost", "node"))["node"])
        .toDF("node", "_above")
    )
    forest = best.select("node").join(deepest_parents, "node", "left")
    pointers = materialize(forest.selectExpr("*", "IF(_above IS NULL, 0, -1) AS cost"))
    prev_n_unresolved = None
    while n_unresolved := (unresolved := pointers.filter("_above IS NOT NULL")).count():
        if n_unresolved == prev_n_unresolved:
            raise CycleError(
                f"{n_unresolved} nodes lie on or below a cycle, among them {unresolved.first()['node']!r}."
            )
        doubled = enrich_join(
            unresolved, pointers.toDF("_above", "_beyond", "_further"), ["_above"]
        )
        resolved = pointers.filter("_above IS NULL")
        pointers = materialize(
            resolved.union(doubled.selectExpr("node", "_beyond", "cost + _further"))
        )
        prev_n_unresolved = n_unresolved
    return pointers.selectExpr("node", "cost", "true AS _open")


def _generate_shortcuts(
    edges: DataFrame, materialize: _Transform
) -> Iterator[DataFrame]:
    """Yield tables of shortcut edges spanning 2, 4, 8, ... hops. Each table has at most one edge per source node."""
    extendable_edges = edges.join(
        edges.selectExpr("source AS target").distinct(), "target", "left_semi"
    )
    shortcuts = (
        extendable_edges.groupBy("source")
        .agg(F.max(struct("target", "cost")).alias("link"))
        .select("source", "link.*")
    )
    for _ in range(_MAX_DOUBLINGS):
        shortcuts = materialize(_compose_links(shortcuts, shortcuts))
        if shortcuts.isEmpty():
            return
        yield shortcuts


def _compose_links(first: DataFrame, second: DataFrame) -> DataFrame:
    first_hop = first.selectExpr("source", "target AS _via", "cost AS _before")
    joined = enrich_join(
        second.withColumnRenamed("source", "_via"), first_hop, ["_via"]
    )
    return joined.filter("source != target").selectExpr(
        "source", "target", "_before + cost AS cost"
    )
