"""Similarity self-join of a corpus on the Jaccard similarity of word shingles.

1. Compute a MinHash signature for each text. Collapse exact duplicates (same words) into one representative.
2. Bucket the representatives by LSH band. Compare the members of an oversized bucket with one leader; those similar
   enough form a *core*, whose internal pairs need no comparison. If the rest of the bucket is still oversized, as with
   templated pages, use ``assign_candidate_groups`` to split it into groups that share their rarest shingles.
3. Split each bucket into blocks. Each pair of blocks, except core-to-core pairs, forms a *tile*, which spreads the
   bucket's work over many tasks with bounded memory.
4. In each tile, prune the pairs that did not collide in an earlier band using the Bayesian test in ``minhash``.
5. Join texts only for the remaining candidate pairs, and compare their shingle sets exactly.

Pairs exist only as indices within a task. A tile outputs a count and one edge for each of its members.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tablewise.llm.arrays import binary_array, split_batches
from tablewise.llm.components import connected_components
from tablewise.llm.documents import (
    broadcast_if_small,
    inclusive_range,
    deduplicate_by_id,
    checkpoint_side_table,
    select_text_columns,
    exclude_ids,
)
from tablewise.llm.families import assign_candidate_groups
from tablewise.llm.minhash import SIGNATURE_DTYPE, MinHashConfig
from tablewise.llm.tiles import TILE_KEY, count_links, list_pairs, prune
from tablewise.operators.joins import enrich_join, fits_broadcast, never_broadcast
from tablewise.session import checkpoint, interim_tables

BLOCK_DOCUMENTS = 512

_BLOCK_BYTES = 3 << 20
# Up to this many blocks, comparing all block pairs is cheaper than computing candidate groups.
_MAX_UNGROUPED_BLOCKS = 2
_DIGEST_BYTES = 16
_SKETCH_SCHEMA = "doc_id long, n_bytes long, digest binary, signature binary"


def cluster_near_duplicates(
    docs: DataFrame,
    matching: MinHashConfig = MinHashConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Link documents whose similarity meets the threshold, and cluster them by connected component.

    Returns ``doc_id``; ``class_id``, the minimum id in its cluster; ``n_links``, the number of other documents similar
    to it, including exact duplicates; and ``representative``, the minimum id among its exact duplicates.
    ``block_documents`` limits per-task memory and does not affect the result.

    A null or empty text has no shingles and forms a singleton cluster. A text shorter than a shingle counts as one
    shingle, and long texts are not truncated. The input is deduplicated with ``deduplicate_by_id``. Other columns are
    ignored, and empty input produces empty output.
    """
    corpus = select_text_columns(deduplicate_by_id(docs))
    with interim_tables(docs.sparkSession, "sketches") as store:
        join = _SimilarityJoin(corpus, store, matching, block_documents)
        # Jaccard distance is a metric, so two texts within half the maximum distance of a third are similar.
        edges = join.links(core_similarity=(1 + matching.threshold) / 2)
        link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = checkpoint_side_table(
            link_counts.join(connected_components(edges.drop("n_links")), "node")
        )
        members = join.with_copies(corpus.select("doc_id")).withColumn(
            "node", col("representative")
        )
        return checkpoint(
            enrich_join(members, components, ["node"], "left").select(
                "doc_id",
                coalesce("component", "representative").alias("class_id"),
                (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
                "representative",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    matching: MinHashConfig = MinHashConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Keep the document with the minimum id in each ``cluster_near_duplicates`` cluster, with all its columns.

    Link counts are not needed, so all texts similar to the same leader form a core and cost one comparison each.
    """
    docs = deduplicate_by_id(docs)
    with interim_tables(docs.sparkSession, "sketches") as store:
        join = _SimilarityJoin(
            select_text_columns(docs), store, matching, block_documents
        )
        components = connected_components(
            join.links(core_similarity=matching.threshold).drop("n_links")
        )
        exact_duplicate_ids = join.copies.filter("doc_id != representative").select(
            "doc_id"
        )
        return exclude_ids(
            docs,
            exact_duplicate_ids.union(
                components.filter("node != component").select("node")
            ),
        )


def find_similar_pairs(
    docs: DataFrame,
    matching: MinHashConfig = MinHashConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each similar pair of exact-duplicate representatives once, as ``left_id``, ``right_id``, ``jaccard``."""
    with interim_tables(docs.sparkSession, "sketches") as store:
        return _SimilarityJoin(
            select_text_columns(deduplicate_by_id(docs)),
            store,
            matching,
            block_documents,
        ).pairs()


class _SimilarityJoin:
    """Join state: a corpus, its sketches, exact duplicates (``copies``) and buckets with multiple representatives."""

    def __init__(
        self,
        corpus: DataFrame,
        store: Callable[[DataFrame], DataFrame],
        matching: MinHashConfig,
        block_documents: int,
    ) -> None:
        self._corpus = corpus
        self._store = store
        self._matching = matching
        self._block_documents = block_documents
        sketches = store(
            corpus.mapInArrow(partial(_compute_sketches, matching), _SKETCH_SCHEMA)
        )
        digests = sketches.select("doc_id", "digest")
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), count("*").alias("n_copies")
        )
        duplicate_groups = checkpoint_side_table(groups.filter("n_copies > 1"))
        self.copies = checkpoint_side_table(
            enrich_join(digests, duplicate_groups, ["digest"]).drop("digest")
        )
        representatives = self.with_copies(sketches).filter("doc_id = representative")
        self._signed = representatives.select("doc_id", "signature", "n_copies")
        self._members = checkpoint_side_table(self._bucket_members(representatives))

    def with_copies(self, rows: DataFrame) -> DataFrame:
        """Add each document's ``representative`` and ``n_copies``, a count that includes the document itself."""
        defaults = {
            "representative": coalesce("representative", "doc_id"),
            "n_copies": coalesce("n_copies", lit(1)),
        }
        return rows.join(broadcast_if_small(self.copies), "doc_id", "left").withColumns(
            defaults
        )

    def links(self, core_similarity: float) -> DataFrame:
        """Return edges (``node``, ``other``) that span the clusters, with partial ``n_links`` counts to sum by node."""
        cores = self._cores(core_similarity)
        tiles = self._survivors(cores)
        tile_edges = tiles.mapInArrow(
            partial(count_links, self._matching), "node long, other long, n_links long"
        )
        if cores is None:
            return self._store(tile_edges)
        core_members = self.with_copies(cores)
        core_sizes = checkpoint_side_table(
            core_members.groupBy("core").agg(F.sum("n_copies").alias("size"))
        )
        core_edges = enrich_join(core_members, core_sizes, ["core"]).selectExpr(
            "doc_id", "core", "size - n_copies"
        )
        return self._store(tile_edges.union(core_edges))

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives."""
        find_pairs = partial(list_pairs, self._matching)
        pairs = self._survivors(cores=None).mapInArrow(
            find_pairs, "left_id long, right_id long, jaccard double"
        )
        ordered_ids = {
            "left_id": least("left_id", "right_id"),
            "right_id": greatest("left_id", "right_id"),
        }
        return checkpoint(pairs.withColumns(ordered_ids))

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by bucket members matching ``condition``."""
        n_members = count_if(condition)
        n_bytes = F.sum(when(condition, col("n_bytes")))
        return least(
            ceil(greatest(n_members / self._block_documents, n_bytes / _BLOCK_BYTES)),
            n_members,
        ).cast("int")

    def _bucket_members(self, representatives: DataFrame) -> DataFrame:
        band_bytes = self._matching.values_per_band * SIGNATURE_DTYPE.itemsize
        starts = range(1, self._matching.bands * band_bytes, band_bytes)
        keys = [
            xxhash64(lit(start), substring("signature", start, band_bytes))
            for start in starts
        ]
        banded = representatives.select(
            "doc_id", "n_bytes", posexplode(array(*keys)).alias("band", "bucket")
        )
        buckets = banded.groupBy("bucket").agg(
            count("*").alias("members"), self._blocks(lit(True)).alias("blocks")
        )
        return enrich_join(
            banded, checkpoint_side_table(buckets.filter("members > 1")), ["bucket"]
        )

    def _cores(self, min_similarity: float) -> DataFrame | None:
        """Return the documents with at least ``min_similarity`` to their leader, with the leader's id as ``core``.

        The leader is the most central text in a document's oversized buckets, ranked by total oversized bucket size.
        """
        oversized = self._members.filter("blocks > 1")
        if oversized.isEmpty():
            return None
        ranks = oversized.groupBy("doc_id").agg(
            struct(-F.sum("members"), "doc_id").alias("rank")
        )
        leaders = checkpoint_side_table(
            oversized.join(ranks, "doc_id")
            .groupBy("bucket")
            .agg(F.min("rank").alias("rank"))
        )
        leaders_by_doc = enrich_join(oversized, leaders, ["bucket"]).groupBy("doc_id")
        leader_assignments = leaders_by_doc.agg(
            F.min("rank")["doc_id"].alias("bucket"), F.max("blocks").alias("blocks")
        )
        tile_columns = {
            "band": lit(0),
            "low_block": lit(-1),
            "high_block": _assign_block("blocks"),
        }
        stack_expr = (
            "stack(2, low_block, bucket, high_block, doc_id) AS (block, doc_id)"
        )
        tile_assignments = (
            leader_assignments.withColumns(tile_columns)
            .selectExpr(*TILE_KEY, stack_expr)
            .distinct()
            .withColumn("core", col("doc_id"))
        )
        find_pairs = partial(
            list_pairs, replace(self._matching, threshold=min_similarity)
        )
        tiles = _in_tiles(
            checkpoint_side_table(tile_assignments), self._signed, self._corpus
        )
        similar_pairs = tiles.mapInArrow(
            find_pairs, "left_id long, right_id long, jaccard double"
        )
        pair_members = similar_pairs.selectExpr(
            "explode(array(left_id, right_id)) AS doc_id", "left_id"
        )
        return self._store(
            pair_members.groupBy("doc_id").agg(F.min("left_id").alias("core"))
        )

    def _seats(self, cores: DataFrame | None) -> DataFrame:
        """Return one row per document and assigned tile. The blocks of a bucket's largest core have negative ids."""
        members = self._members.withColumns(
            {"core": col("doc_id"), "in_core": lit(False), "core_blocks": lit(0)}
        )
        if cores is not None:
            with_cores = members.drop("core").join(
                broadcast_if_small(cores), "doc_id", "left"
            )
            with_cores = checkpoint_side_table(
                with_cores.withColumn("core", coalesce("core", "doc_id"))
            )
            members = with_cores.filter("blocks = 1").unionByName(
                self._split_by_core(with_cores.filter("blocks > 1"))
            )
        is_oversized = col("blocks") > _MAX_UNGROUPED_BLOCKS
        if not members.filter(is_oversized).isEmpty():
            members = members.filter(~is_oversized).unionByName(
                self._split_by_family(members.filter(is_oversized))
            )
        block = when(col("in_core"), -1 - _assign_block("core_blocks")).otherwise(
            _assign_block("blocks")
        )
        first_paired_block = when(col("in_core"), 0).otherwise(-col("core_blocks"))
        return (
            members.withColumn("block", block)
            .withColumn(
                "facing",
                explode(inclusive_range(first_paired_block, col("blocks") - 1)),
            )
            .withColumns(
                {
                    "low_block": least("block", "facing"),
                    "high_block": greatest("block", "facing"),
                }
            )
            .select(*TILE_KEY, "block", "doc_id", "core")
        )

    def _split_by_family(self, oversized: DataFrame) -> DataFrame:
        """Split buckets by candidate group. Texts without a group have no match in these buckets and are dropped."""
        oversized = checkpoint_side_table(oversized)
        member_texts = self._corpus.join(
            broadcast_if_small(
                checkpoint_side_table(oversized.select("doc_id").distinct())
            ),
            "doc_id",
            "left_semi",
        )
        with_groups = oversized.join(
            broadcast_if_small(
                checkpoint_side_table(
                    assign_candidate_groups(member_texts, self._matching, self._store)
                )
            ),
            "doc_id",
        )
        rebucketed = with_groups.withColumn(
            "bucket", xxhash64("bucket", "family")
        ).drop("family")
        return self._split_by_core(checkpoint_side_table(rebucketed))

    def _split_by_core(self, oversized: DataFrame) -> DataFrame:
        core_sizes = oversized.groupBy("bucket", "core").count()
        largest_cores = checkpoint_side_table(
            core_sizes.groupBy("bucket").agg(max_by("core", "count").alias("largest"))
        )
        flagged = enrich_join(oversized, largest_cores, ["bucket"]).withColumn(
            "in_core", expr("core = largest")
        )
        block_aggs = self._blocks(~col("in_core")).alias("blocks"), self._blocks(
            col("in_core")
        ).alias("core_blocks")
        block_counts = checkpoint_side_table(flagged.groupBy("bucket").agg(*block_aggs))
        return enrich_join(
            flagged.drop("largest", "blocks", "core_blocks"), block_counts, ["bucket"]
        )

    def _survivors(self, cores: DataFrame | None) -> DataFrame:
        """Return each tile's representatives that have a candidate pair after pruning, with signatures and texts."""
        tile_assignments = checkpoint_side_table(self._seats(cores))
        prune_tiles = partial(prune, self._matching, tile_assignments.columns)
        candidates = checkpoint(
            _in_tiles(tile_assignments, self._signed).mapInArrow(
                prune_tiles, tile_assignments.schema
            )
        )
        return _in_tiles(checkpoint_side_table(candidates), self._signed, self._corpus)


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks_col).cast("int")


def _in_tiles(seats: DataFrame, *details: DataFrame) -> DataFrame:
    """Join tile assignments to ``details`` and sort by tile. Filter before the shuffle if the ids can be broadcast."""
    doc_ids = checkpoint_side_table(seats.select("doc_id").distinct())
    can_broadcast = fits_broadcast(doc_ids)
    for rows in details:
        filtered = (
            rows.join(broadcast(doc_ids), "doc_id", "left_semi")
            if can_broadcast
            else rows
        )
        seats = never_broadcast(seats).join(filtered, "doc_id")
    return seats.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "block", "doc_id"
    )


def _compute_sketches(
    matching: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the byte size, shingle digest and MinHash signature of each text with at least one word."""
    for batch in split_batches(batches):
        hashes, offsets = matching.shingle_hashes(batch["text"])
        non_empty, offsets = batch.filter(np.diff(offsets) > 0), np.unique(offsets)
        digests = [
            blake2b(hashes[start:end], digest_size=_DIGEST_BYTES).digest()
            for start, end in pairwise(offsets)
        ]
        signature_offsets = (
            np.arange(len(offsets)) * matching.n_values * SIGNATURE_DTYPE.itemsize
        )
        yield pa.record_batch(
            {
                "doc_id": non_empty["doc_id"],
                "n_bytes": pc.binary_length(non_empty["text"]).cast(pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "signature": binary_array(
                    matching.signatures(hashes, offsets), signature_offsets
                ),
            }
        )
