"""Test that shard sizes are proportional to weights and that rebalancing moves as few rows as possible."""

import math
import struct
from dataclasses import replace

import pytest
from xxhash import xxh64_intdigest

from tablewise.llm.sharding import (
    LEVELS,
    Node,
    assign_shards,
    build_balanced_tree,
    find_moved_documents,
    write_shards,
)
from tests.llm.corpora import documents
from tests.support import assert_rows_equal, table

N_ROWS = 40_000
HEAVY_RACK = Node(0, 3, [Node(0, 2), Node(1), Node(9, 0)])
TREE = [
    Node(0, 4, [HEAVY_RACK, Node(1, 1, [Node(2)])]),
    Node(1, 1, [Node(2, 5, [Node(3), Node(4)])]),
]


@pytest.fixture
def many(spark):
    return spark.range(N_ROWS).toDF("doc_id")


def test_shard_sizes_follow_weights_at_every_level_and_slots_are_contiguous(
    many, at_any_size
):
    shards = (
        assign_shards(many, TREE).toPandas().sort_values("doc_id").groupby("shard").slot
    )
    assert (shards.size() / N_ROWS).to_dict() == pytest.approx(
        {0: 0.4, 1: 0.2, 2: 0.2, 3: 0.1, 4: 0.1}, rel=0.05
    )
    assert all(slots.tolist() == list(range(len(slots))) for _, slots in shards)


def chained_hash(*values):
    """Reproduce Spark's ``xxhash64`` for the given byte-encoded values, as an unsigned integer."""
    seed = 42
    for value in values:
        seed = xxh64_intdigest(value, seed)
    return seed


def expected_placement(doc_id, nodes, levels=LEVELS):
    def rendezvous_score(node):
        bits = (
            chained_hash(
                struct.pack("<q", doc_id),
                levels[0].encode(),
                struct.pack("<i", node.number),
            )
            >> 12
        )
        return (
            -math.log((bits + 0.5) / 2**52) / node.weight if node.weight else math.inf
        )

    selected = min(nodes, key=rendezvous_score)
    return [
        selected.number,
        *(
            expected_placement(doc_id, selected.children, levels[1:])
            if selected.children
            else []
        ),
    ]


@pytest.mark.parametrize("tree", [TREE, build_balanced_tree(40)])
def test_placements_and_slots_match_reference_tree_traversal(spark, tree):
    paths = {doc_id: expected_placement(doc_id, tree) for doc_id in range(-50, 550)}
    expected = [
        (n, *path, sum(paths[prev_id] == path for prev_id in range(-50, n)))
        for n, path in paths.items()
    ]
    assert_rows_equal(
        assign_shards(spark.range(-50, 550).toDF("doc_id"), tree), expected
    )


def test_duplicate_ids_get_distinct_slots_regardless_of_input_order(spark, as_if_large):
    rows = [(doc_id, text) for doc_id in (3, 7) for text in "aabcdefgh"]
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[0],
            chained_hash(struct.pack("<q", row[0]), row[1].encode()) ^ 2**63,
        ),
    )
    for input_rows in (rows, rows[::-1]):
        sharded_df = assign_shards(
            table(spark, "doc_id long, text string", input_rows), build_balanced_tree(1)
        )
        assert_rows_equal(
            sharded_df.select("doc_id", "text", "slot"),
            [(*row, slot) for slot, row in enumerate(sorted_rows)],
        )


def test_increasing_rack_weight_moves_rows_only_within_its_region(many):
    reweighted_tree = [
        replace(TREE[0], children=[replace(HEAVY_RACK, weight=7), TREE[0].children[1]]),
        TREE[1],
    ]
    [movement] = (
        find_moved_documents(many, TREE, reweighted_tree)
        .groupBy("source.rack", "target.rack")
        .count()
        .collect()
    )
    assert tuple(movement) == (1, 0, pytest.approx(0.1 * N_ROWS, rel=0.05))


@pytest.mark.parametrize("shards", [1, 2, 3, 6, 40, 41])
def test_adding_shard_moves_rows_only_to_new_shard(many, shards):
    [movement] = (
        find_moved_documents(
            many, build_balanced_tree(shards), build_balanced_tree(shards + 1)
        )
        .groupBy("target.shard")
        .count()
        .collect()
    )
    assert tuple(movement) == (shards, pytest.approx(N_ROWS / (shards + 1), rel=0.3))


@pytest.mark.parametrize(
    "leaves", [[], [Node(1, 0)], [Node(1, -1), Node(2)], [Node(1), Node(1)]]
)
def test_rejects_empty_rack_invalid_weights_and_duplicate_shards(many, leaves):
    with pytest.raises(ValueError):
        assign_shards(many, [Node(0, 1, [Node(0, 1, leaves)])])


def test_shards_are_written_to_partition_directories(spark, tmp_path):
    docs = documents(spark, map(str, range(50)))
    write_shards(docs, TREE, str(tmp_path / "shards"))
    expected = assign_shards(docs, TREE)
    assert (tmp_path / "shards/region=0/rack=1/shard=2").is_dir()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(expected.columns),
        expected.collect(),
    )
