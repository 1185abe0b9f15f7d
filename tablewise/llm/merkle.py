"""Merkle tree manifest for a corpus, with inclusion proofs that verify individual rows against the root.

Each source has its own tree with one leaf per row. The source roots are the leaves of a top-level tree (``crown``).
Each level is built with a self-join: the first child of each parent computes its siblings' positions, joins to those
nodes and emits the parent. The join key includes the position, so a dominant source causes no skew, and each level
shrinks by the fan-out factor. Digests are lowercase hex SHA-256. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    left,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substr,
)

from tablewise.functions.columns import named
from tablewise.operators.joins import (
    enrich_join,
    measured_checkpoint,
    never_broadcast,
    union_all,
)
from tablewise.operators.running import (
    WHOLE_GROUP,
    running_sum,
    with_running_aggregates,
)
from tablewise.session import checkpoint, interim_tables

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_CHARACTERS = 64
# Nodes are keyed by tree and position within the level. The tree is a struct so that joins on source are null-safe.
_NODE_KEY = ["tree", "position"]
_RANGE_KEY = ["tree", "range"]
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if it is null."""
    values = [named(name).cast("string") for name in fields]
    encoded = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return sha2(concat(*encoded), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Each step holds the siblings ``before`` and ``after`` the node."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus (``None`` if it is empty) and the persisted tree levels, leaves first."""

    root: str | None
    fan_out: int
    fields: Sequence[str]
    source_levels: Sequence[DataFrame]
    crown_levels: Sequence[DataFrame]

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its ``subroot``, which changes if and only if that source's rows change."""
        return self.crown_levels[0].selectExpr("source", "digest AS subroot")

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and the leaf-to-root ``proof`` per leaf."""
        return self._with_proofs(self.source_levels[0])

    def verify(self, docs: DataFrame) -> DataFrame:
        """Check each proof against the row of ``docs`` with the same ID, adding ``folded_root`` and ``verified``.

        IDs are matched null-safely. If several rows share an ID, the one matching the leaf is used, falling back to the
        one with the smallest digest. A leaf whose row is missing fails verification and has a null ``folded_root``.
        """
        digests = docs.select(
            struct(col("doc_id").cast("long").alias("doc_id")).alias("owner"),
            self._digest(),
        )
        leaves = self.source_levels[0].withColumn("owner", struct("doc_id"))
        distinct_digests = never_broadcast(checkpoint(digests.distinct()))
        min_digests = distinct_digests.groupBy("owner").agg(
            F.min("digest").alias("least")
        )
        matched = leaves.join(
            distinct_digests.withColumn("fitting", col("digest")),
            ["owner", "digest"],
            "left",
        )
        resolved = matched.join(
            never_broadcast(min_digests), "owner", "left"
        ).withColumn("claim", nvl("fitting", "least"))
        with_proofs = self._with_proofs(resolved, "claim")
        with_roots = with_proofs.withColumn(
            "folded_root", root_from_proof(col("claim"), col("proof"))
        )
        return with_roots.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        ).drop("claim")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``digest`` of added or modified rows, which match no leaf in the manifest."""
        digests = docs.select("doc_id", self._digest()).distinct()
        return digests.join(
            never_broadcast(self.source_levels[0].select("digest").distinct()),
            "digest",
            "left_anti",
        )

    def _digest(self) -> Column:
        return leaf_digest(self.fields).alias("digest")

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        """Attach proofs to the leaves, working top-down so that no node joins to more rows than it has children."""
        root_proof = self.crown_levels[-1].selectExpr(
            "tree", f"{_EMPTY_PROOF} AS proof"
        )
        source_proofs = self._descend(self.crown_levels, root_proof)
        subroots = source_proofs.selectExpr(
            "struct(source) AS tree", "proof", "digest AS subroot"
        )
        leaf_proofs = self._descend([leaves, *self.source_levels[1:]], subroots)
        root = lit(self.root).cast("string").alias("root")
        return leaf_proofs.select(
            "doc_id",
            "tree.source",
            col("digest").alias("leaf"),
            "subroot",
            root,
            "proof",
            *extra_cols,
        )

    def _descend(self, levels: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
        """Propagate the columns of ``roots`` down to each tree's leaves, extending ``proof`` at every level."""
        digest_offset = col("position") % self.fan_out * _DIGEST_CHARACTERS
        before = left("children", digest_offset)
        after = substr("children", digest_offset + _DIGEST_CHARACTERS + 1)
        proof = array_prepend(
            "proof", struct(before.alias("before"), after.alias("after"))
        )
        current = levels[-1].join(never_broadcast(roots), "tree")
        for nodes in reversed(levels[:-1]):
            parents = never_broadcast(
                current.selectExpr(
                    *roots.columns, "position AS parent", "preimage AS children"
                )
            )
            children = nodes.filter("width > 1").withColumn(
                "parent", _int_divide("position", self.fan_out)
            )
            children = (
                children.join(parents, ["tree", "parent"])
                .withColumn("proof", proof)
                .drop("parent", "children")
            )
            current = children.unionByName(
                nodes.filter("width = 1").join(never_broadcast(roots), "tree")
            )
        return current


def write_manifest(
    docs: DataFrame, path: str, fan_out: int = FAN_OUT, fields: Sequence[str] = FIELDS
) -> Manifest:
    """Hash each row's ``fields``, write all tree levels to a new directory and return a manifest backed by those files.

    Leaves are sorted by ``doc_id`` within each ``source``, and sources are sorted bytewise. Each group of up to
    ``fan_out`` consecutive nodes is hashed into a parent until one node remains. A single leaf is its own root.

    Every row becomes a leaf, including duplicates. Null IDs and sources sort first, and ties on ID are broken by
    digest. Null and empty texts hash differently, and long texts are not truncated. Other columns are ignored. Empty
    input produces no leaves and no root. Texts are read once and never shuffled.
    """
    if fan_out < 2:
        raise ValueError("A parent must be able to have at least two children.")
    spark = docs.sparkSession
    tree = struct(col("source").cast("string").alias("source")).alias("tree")
    with interim_tables(spark, "leaves") as materialize:
        leaves = materialize(
            docs.select(
                tree, col("doc_id").cast("long"), leaf_digest(fields).alias("digest")
            )
        )
        source_levels = _write_levels(
            leaves, ["doc_id", "digest"], f"{path}/sources", fan_out
        )
    subroots = union_all(
        level.filter("width = 1").select("tree.source", "digest")
        for level in source_levels
    )
    crown_levels = _write_levels(
        subroots.withColumn("tree", lit(0)), ["source"], f"{path}/crown", fan_out
    )
    metadata = {
        "fan_out": fan_out,
        "fields": list(fields),
        "sources": len(source_levels),
        "crown": len(crown_levels),
    }
    summary = (
        crown_levels[-1]
        .agg(F.max("digest").alias("root"))
        .withColumns({name: lit(value) for name, value in metadata.items()})
    )
    summary.write.parquet(f"{path}/summary")
    return Manifest(summary.first().root, fan_out, fields, source_levels, crown_levels)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest. The summary is written last, so a partially written manifest cannot be read."""
    summary = spark.read.parquet(f"{path}/summary").first()

    def read_levels(name: str) -> list[DataFrame]:
        return [
            spark.read.parquet(f"{path}/{name}/level-{level}")
            for level in range(summary[name])
        ]

    return Manifest(
        summary.root,
        summary.fan_out,
        summary.fields,
        read_levels("sources"),
        read_levels("crown"),
    )


def _write_levels(
    leaves: DataFrame, sort_cols: Sequence[str], path: str, fan_out: int
) -> list[DataFrame]:
    """Build and write the levels bottom-up. ``width`` is a tree's node count at that level, so roots have width 1."""

    def write_level(nodes: DataFrame, level: int) -> DataFrame:
        nodes.write.parquet(f"{path}/level-{level}", compression="zstd")
        return nodes.sparkSession.read.schema(nodes.schema).parquet(
            f"{path}/level-{level}"
        )

    levels = [write_level(_assign_leaf_positions(leaves, sort_cols), 0)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 0
    while fan_out ** (len(levels) - 1) < max_width:
        levels.append(
            write_level(
                _build_parent_level(levels[-1].filter("width > 1"), fan_out),
                len(levels),
            )
        )
    return levels


def _assign_leaf_positions(leaves: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort the leaves, then number them per tree, offset by the counts in earlier partitions."""
    sorted_leaves = leaves.repartitionByRange("tree", *sort_cols).sortWithinPartitions(
        "tree", *sort_cols
    )
    index_cols = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    indexed = checkpoint(sorted_leaves.withColumns(index_cols))
    partition_stats = checkpoint(
        indexed.groupBy(*_RANGE_KEY).agg(
            count("*").alias("size"), F.max("serial").alias("last")
        )
    )
    totals = {"so_far": running_sum("size"), "width": running_sum("size", WHOLE_GROUP)}
    with_offsets = enrich_join(
        indexed,
        measured_checkpoint(
            with_running_aggregates(partition_stats, ["tree"], ["range"], **totals)
        ),
        _RANGE_KEY,
    )
    return with_offsets.selectExpr(
        *leaves.columns, "so_far - 1 - (last - serial) AS position", "width"
    )


def _build_parent_level(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Build the next level up. Each parent keeps its concatenated child digests as ``preimage`` for building proofs."""
    position = col("position")
    first_children = nodes.filter(position % fan_out == 0).select(
        *_NODE_KEY, "width", "digest"
    )
    sibling_position = (
        position.bitwiseXOR(1)
        if fan_out == 2
        else explode(sequence(position + 1, position + fan_out - 1))
    )
    siblings = never_broadcast(
        nodes.selectExpr("tree", "position AS sibling", "digest AS sibling_digest")
    )
    sibling_digests = sort_array(collect_list(struct("sibling", "sibling_digest")))[
        "sibling_digest"
    ]
    return (
        first_children.withColumn("sibling", sibling_position)
        .join(siblings, ["tree", "sibling"], "left")
        .groupBy(*first_children.columns)
        .agg(concat_ws("", "digest", sibling_digests).alias("preimage"))
        .withColumn("digest", sha2("preimage", 256))
        .withColumns(
            {
                "position": _int_divide("position", fan_out),
                "width": _int_divide(f"width + {fan_out - 1}", fan_out),
            }
        )
    )


def _int_divide(dividend: str, divisor: int) -> Column:
    return expr(f"({dividend}) div {divisor}")
