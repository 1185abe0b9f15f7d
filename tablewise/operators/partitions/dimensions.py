"""Multi-dimensional partitions, where each named dimension is a table of ``key`` and ``ordinal``.

Keys can come from a static list, column values, time windows or a stored dynamic list. Every combination of keys is
a partition, whose partition key concatenates them with ``|`` in dimension name order.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    desc,
    lit,
    posexplode,
    struct,
    zeroifnull,
)

from tablewise.operators.joins import enrich_join, never_broadcast
from tablewise.operators.partitions.coverage import compact_key_ranges
from tablewise.operators.partitions.spine import KEY_SEPARATOR
from tablewise.operators.running import number_rows
from tablewise.session import checkpoint

Dimensions = Mapping[str, DataFrame]

# Takes a parent dimension's keys and returns each ``parent_key`` that is read, paired with the ``child_key`` that
# reads it. The ``child_key`` column is omitted if every child key reads the same parent keys.
Rule = Callable[[DataFrame], DataFrame]


def dimension_from_list(spark: SparkSession, keys: Sequence) -> DataFrame:
    """Build a dimension from a static list of keys."""
    return spark.range(1).select(
        posexplode(_string_array(dict.fromkeys(keys))).alias("ordinal", "key")
    )


def dimension_from_table(
    keys: DataFrame, order_by: Sequence[str] = ("key",), by: Sequence[str] = ()
) -> DataFrame:
    """Build a dimension from a table of distinct keys, dropping keys that contain the separator."""
    valid_keys = keys.filter(~col("key").contains(KEY_SEPARATOR))
    return number_rows(checkpoint(valid_keys), order_by, "_number", by).select(
        *by, "key", col("_number").alias("ordinal")
    )


def grid(dimensions: Dimensions, by: Sequence[str] = ()) -> DataFrame:
    """Return every partition with its ``partition_key`` and each dimension's key and ordinal (``<name>_no``).

    With ``by``, the tables hold the dimensions of multiple assets. The largest table is distributed across tasks. The
    others are broadcast, falling back to a salted join if they are too large.
    """
    tables = [
        checkpoint(
            keys.select(*by, "key", "ordinal", lit(0)).toDF(
                *by, name, f"{name}_no", "_grid"
            )
        )
        for name, keys in dimensions.items()
    ]
    partitions, *smaller_tables = (
        sorted(tables, key=lambda keys: -keys.count()) if len(tables) > 1 else tables
    )
    for keys in smaller_tables:
        partitions = enrich_join(partitions, keys, [*by, "_grid"])
    return partitions.drop("_grid").withColumn(
        "partition_key", concat_ws(KEY_SEPARATOR, *sorted(dimensions))
    )


def status_runs(
    dimensions: Dimensions, materialized: DataFrame, along: str
) -> DataFrame:
    """Return maximal ranges of MATERIALIZED or MISSING partitions along one dimension, per ``asset_key``.

    ``materialized`` has ``asset_key`` and one column per dimension. Duplicate rows and unknown keys are ignored.
    """
    _require_dimension(along, dimensions)
    join_keys = ["asset_key", *dimensions]
    other_dimensions = sorted(dimensions.keys() - {along})
    statuses = (
        materialized.select(*join_keys)
        .distinct()
        .withColumn("status", lit("MATERIALIZED"))
    )
    partitions = (
        never_broadcast(grid(dimensions, ["asset_key"]))
        .join(statuses, join_keys, "left")
        .fillna({"status": "MISSING"})
    )
    return compact_key_ranges(
        partitions.withColumnRenamed(f"{along}_no", "ordinal"),
        [*other_dimensions, "status"],
    )


def same_key(keys: DataFrame) -> DataFrame:
    """Map each child key to the identical parent key."""
    return keys.selectExpr("key AS parent_key", "key AS child_key")


def every_key(keys: DataFrame) -> DataFrame:
    """Map each child key to all parent keys."""
    return keys.selectExpr("key AS parent_key")


def last_key(keys: DataFrame) -> DataFrame:
    """Map each child key to the last parent key."""
    return every_key(keys.orderBy(desc("ordinal")).limit(1))


def specific_keys(parent_keys: Collection) -> Rule:
    """Return a rule that maps each child key to the given parent keys."""
    return lambda keys: every_key(
        keys.filter(array_contains(_string_array(parent_keys), col("key")))
    )


def paired_keys(pairs: DataFrame) -> Rule:
    """Return a rule defined by a table of ``parent_key`` and ``child_key`` pairs, such as time window overlaps."""
    return (
        lambda keys: pairs.select("parent_key", "child_key")
        .distinct()
        .join(every_key(keys), "parent_key", "semi")
    )


@dataclass(frozen=True)
class DimensionMapping:
    """A mapping from a child dimension to a parent dimension. Unmapped dimensions do not restrict what is read."""

    child: str
    parent: str
    rule: Rule = same_key


def roll_up(
    df: DataFrame,
    parent: Dimensions,
    child: Dimensions,
    mappings: Sequence[DimensionMapping],
    **totals: Column,
) -> DataFrame:
    """Return every child partition with ``totals`` aggregated over the rows of ``df`` in its upstream partitions.

    ``df`` has one column per parent dimension; pass the parent's ``grid`` to aggregate the partitions themselves.
    ``n_upstream`` counts upstream partitions, including empty ones. An aggregate over no rows is null. Input shared by
    all keys of a dimension is aggregated only once, which avoids joining partitions pairwise.
    """
    for mapping in mappings:
        _require_dimension(mapping.child, child)
        _require_dimension(mapping.parent, parent)
    mappings_by_parent = {mapping.parent: mapping for mapping in mappings}
    if min(len(mappings_by_parent), len({mapping.child for mapping in mappings})) < len(
        mappings
    ):
        raise ValueError("A dimension may be mapped only once.")

    partitions = grid(child)
    join_keys = []
    counts = []
    for name, keys in parent.items():
        key_mapping = checkpoint(
            mappings_by_parent[name].rule(keys)
            if name in mappings_by_parent
            else every_key(keys)
        )
        if "child_key" in key_mapping.columns:
            join_key = f"_reader_{len(join_keys)}"
            count_col = f"_count_{len(join_keys)}"
            key_mapping = key_mapping.withColumnRenamed("child_key", join_key)
            partitions = partitions.withColumn(
                join_key, col(mappings_by_parent[name].child)
            )
            partitions = enrich_join(
                partitions,
                key_mapping.groupBy(join_key).agg(count("*").alias(count_col)),
                [join_key],
                "left",
            )
            join_keys.append(join_key)
            counts.append(zeroifnull(count_col))
        else:
            counts.append(lit(key_mapping.count()).cast("long"))
        df = enrich_join(df, key_mapping.withColumnRenamed("parent_key", name), [name])

    aggregated = df.groupBy(*join_keys).agg(
        struct(*[total.alias(name) for name, total in totals.items()]).alias("_sums")
    )
    if join_keys:
        partitions = enrich_join(partitions, checkpoint(aggregated), join_keys, "left")
    else:
        partitions = partitions.withColumn("_sums", aggregated.scalar())
    return partitions.select(
        "partition_key",
        *sorted(child),
        math.prod(counts).alias("n_upstream"),
        "_sums.*",
    )


def _string_array(keys: Collection) -> Column:
    return array(*[lit(str(key)) for key in keys]).cast("array<string>")


def _require_dimension(name: str, dimensions: Dimensions) -> None:
    if name not in dimensions:
        raise ValueError(
            f"There is no dimension {name!r}; use one of {sorted(dimensions)}."
        )
