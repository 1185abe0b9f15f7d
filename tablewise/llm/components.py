"""Connected components by repeated contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tablewise.llm.documents import checkpoint_side_table
from tablewise.operators.joins import enrich_join
from tablewise.session import target_parallelism, interim_tables

_ID_ORDERED_ITERATIONS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of the edges (``node``, ``other``) with the smallest node id in its ``component``.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours. The first iterations rank by id,
    which contracts stars and cliques immediately. Later ones rank by a new hash each time, so even a long path needs
    only a logarithmic number of iterations. High-degree nodes are pre-aggregated, and broadcast or salted in joins.
    """
    both_directions = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    mappings = []
    # Write to tables for accurate sizes. A checkpoint would inherit Spark's size estimate, which each iteration cubes.
    with interim_tables(edges.sparkSession, "components") as materialize:
        while not mappings or not edges.isEmpty():
            candidates = edges.select(inline(both_directions)).select(
                "node", explode(array("node", "other")).alias("to")
            )
            rank = (
                col("to")
                if len(mappings) < _ID_ORDERED_ITERATIONS
                else xxhash64("to", lit(len(mappings)))
            )
            mappings.append(
                checkpoint_side_table(
                    candidates.groupBy("node").agg(min_by("to", rank).alias("to"))
                )
            )
            relabeled_edges = _relabel_nodes(
                _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
            )
            edges = materialize(
                relabeled_edges.filter("node != other")
                .distinct()
                .coalesce(target_parallelism(edges.sparkSession))
            )

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = checkpoint_side_table(_relabel_nodes(mapping, "to", labels))
    if len(mappings) > _ID_ORDERED_ITERATIONS:
        labels = _relabel_nodes(
            labels, "to", checkpoint_side_table(labels.groupBy("to").agg(F.min("node")))
        )
    return labels.select("node", col("to").alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` using ``mapping``, leaving unmapped ids unchanged."""
    joined = enrich_join(df, mapping.toDF(column, "_moved"), [column], "left")
    return joined.withColumn(column, coalesce("_moved", column)).select(*df.columns)
