"""Use prefix filtering to separate near-duplicate candidates from texts that only share a template.

Given a global shingle order, if two texts have similarity of at least t, their first shared shingle lies within the
first 1 - t of the longer text's shingles and the first (1 - t) / (1 + t) of the shorter one's (Xiao, Wang, Lin and Yu,
2008). Ordering by ascending frequency puts template shingles last, so they link no documents. Texts connected by
prefix shingles form a candidate group (``family``), and a similar pair is never split across groups.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tablewise.llm.arrays import list_array, split_batches
from tablewise.llm.components import connected_components
from tablewise.llm.documents import checkpoint_side_table
from tablewise.llm.minhash import MinHashConfig
from tablewise.operators.joins import enrich_join


def assign_candidate_groups(
    corpus: DataFrame,
    config: MinHashConfig,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign a group (``family``) to each ``doc_id`` that may have a near-duplicate, without enumerating pairs."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = config.shingle_hashes(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "own": list_array(hashes.view("int64"), offsets),
                }
            )

    shingle_sets = corpus.mapInArrow(
        hash_shingles, "doc_id long, own array<long>"
    ).withColumn("own", array_distinct("own"))
    shingles = materialize(shingle_sets.withColumn("size", size("own"))).selectExpr(
        "doc_id", "size", "explode(own) AS shingle"
    )
    shared_shingles = enrich_join(
        shingles,
        checkpoint_side_table(shingles.groupBy("shingle").count().filter("count > 1")),
        ["shingle"],
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shared")

    def get_prefix_length(overlap: Fraction) -> Column:
        """Return the length of the shared-shingle prefix that a match must intersect. Unshared shingles sort first."""
        min_overlap = expr(
            f"(bigint(size) * {overlap.numerator} + {overlap.denominator - 1}) div {overlap.denominator}"
        )
        return greatest(size("shared") - min_overlap + 1, lit(0)).cast("int")

    threshold = Fraction(config.threshold).limit_denominator()
    probe_prefix = F.slice("shared", 1, get_prefix_length(threshold))
    index_prefix_length = get_prefix_length(2 * threshold / (1 + threshold))
    prefixes = (
        shared_shingles.groupBy("doc_id", "size")
        .agg(sorted_shingles)
        .select("doc_id", probe_prefix, index_prefix_length)
    )
    prefix_entries = materialize(prefixes.toDF("node", "prefix", "n_offered")).select(
        "node", "n_offered", posexplode("prefix")
    )
    prefix_index = checkpoint_side_table(
        prefix_entries.filter("pos < n_offered")
        .groupBy("col")
        .agg(F.min("node").alias("other"))
    )
    edges = (
        enrich_join(prefix_entries, prefix_index, ["col"])
        .filter("node != other")
        .select("node", "other")
        .distinct()
    )
    return connected_components(materialize(edges)).selectExpr(
        "node AS doc_id", "component AS family"
    )
