"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by hashing the document id with the child's identifier and scaling by its weight.
The lowest score is selected, so a child is chosen in proportion to its weight, and its score is independent of its
siblings. Changing one weight moves documents only into or out of that subtree, and only within its parent. Placement
uses only built-in Spark expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tablewise.functions.columns import row_hash
from tablewise.llm.documents import has_duplicate_ids
from tablewise.operators.running import number_rows

LEVELS = ("region", "rack", "shard")

_HASH_BITS = 52


@dataclass(frozen=True)
class Node:
    """A region, rack or shard in the placement tree. Its weight is relative to its siblings', and 0 drains it."""

    number: int
    weight: float = 1.0
    children: Sequence["Node"] = ()


def build_balanced_tree(
    num_shards: int, num_regions: int = 2, racks_per_region: int = 2
) -> list[Node]:
    """Build a tree of equally weighted regions and racks, with shards 0, 1, ... assigned to racks round-robin.

    Region and rack weights stay fixed as shards are added, so documents move only to the new shard. The trade-off is
    that expected shard sizes are equal only when the shard count is a multiple of the rack count.
    """
    num_racks = num_regions * racks_per_region

    def build_rack(rack_id: int) -> Node:
        return Node(
            rack_id,
            children=[
                Node(shard_id) for shard_id in range(rack_id, num_shards, num_racks)
            ],
        )

    return [
        Node(
            region_id,
            children=[
                build_rack(rack_id)
                for rack_id in range(region_id, min(num_racks, num_shards), num_regions)
            ],
        )
        for region_id in range(min(num_regions, num_shards))
    ]


def compute_placement(key: Column, tree: Sequence[Node]) -> Column:
    """Return a key's ``region``, ``rack`` and ``shard`` as a struct. Only the children along its path are scored."""
    shard_ids = [
        shard.number
        for region in tree
        for rack in region.children
        for shard in rack.children
    ]
    if len(set(shard_ids)) < len(shard_ids):
        raise ValueError("A shard may stand only once in a tree.")
    subtree = _tree_to_literal(tree)
    for level in LEVELS:
        subtree = _select_node(key, level, subtree)["below"]
    return subtree


def _tree_to_literal(nodes: Sequence[Node], path: Sequence[int] = ()) -> Column:
    """Encode the nodes with positive weight as nested arrays. A shard's ``below`` field holds its full path."""
    if len(path) == len(LEVELS):
        return struct(
            *[lit(node_id).alias(level) for level, node_id in zip(LEVELS, path)]
        )
    if not all(0 <= node.weight < math.inf for node in nodes) or not any(
        node.weight for node in nodes
    ):
        raise ValueError(
            f"The {LEVELS[len(path)]}s under {list(path)} need finite weights, none negative, not all 0."
        )
    if len({node.number for node in nodes}) < len(nodes):
        raise ValueError(
            f"The {LEVELS[len(path)]}s under {list(path)} need different numbers."
        )

    def node_to_struct(node: Node) -> Column:
        subtree = _tree_to_literal(node.children, (*path, node.number)).alias("below")
        return struct(
            lit(node.number).alias("number"),
            lit(float(node.weight)).alias("weight"),
            subtree,
        )

    return array(*[node_to_struct(node) for node in nodes if node.weight])


def _select_node(key: Column, level: str, nodes: Column) -> Column:
    def score_node(node: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(key, lit(level), node["number"]), 64 - _HASH_BITS
        )
        score = -log((hash_bits + 0.5) / 2**_HASH_BITS) / node["weight"]
        return struct(score.alias("time"), node.alias("node"))

    return array_min(transform(nodes, score_node))["node"]


def assign_shards(docs: DataFrame, tree: Sequence[Node]) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, the zero-based row number within the shard, ordered by id.

    Placement depends only on ``doc_id``, so texts may be null, empty, long or duplicated. Rows with the same id, or a
    null id, share a shard and get distinct slots, ordered by ``row_hash``. Existing columns with these four names are
    replaced and all others are preserved. Empty input gives empty output. Each shard is numbered in chunks, so no
    single task has to process a whole shard.
    """
    payload = docs.drop(*LEVELS, "slot")
    # The row hash reads every column, so skip it when there are no ties to break.
    tiebreaker = (row_hash(payload) if has_duplicate_ids(docs) else lit(0)).alias("tie")
    assigned = payload.select(
        struct("*").alias("row"),
        "doc_id",
        tiebreaker,
        compute_placement(col("doc_id").cast("long"), tree).alias("place"),
    ).select("row", "doc_id", "tie", "place.*")
    return number_rows(assigned, ["doc_id", "tie"], "slot", by=["shard"]).select(
        "row.*", *LEVELS, "slot"
    )


def write_shards(docs: DataFrame, tree: Sequence[Node], path: str) -> None:
    """Write Parquet to a new directory, partitioned by region, rack and shard. Each file holds a range of slots."""
    sort_columns = [*LEVELS, "slot"]
    assigned = (
        assign_shards(docs, tree)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    assigned.write.partitionBy(*LEVELS).parquet(path)


def find_moved_documents(
    docs: DataFrame, old_tree: Sequence[Node], new_tree: Sequence[Node]
) -> DataFrame:
    """Return ``doc_id`` and the ``source`` and ``target`` placements of documents that move between the two trees."""
    key = col("doc_id").cast("long")
    placements = docs.select(
        key,
        compute_placement(key, old_tree).alias("source"),
        compute_placement(key, new_tree).alias("target"),
    )
    return placements.filter(col("source") != col("target"))
