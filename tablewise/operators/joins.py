"""Skew-tolerant equi-joins and set operations on key tables."""

from collections.abc import Iterable, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tablewise.functions.columns import named, row_hash
from tablewise.session import (
    checkpoint,
    is_checkpoint,
    observed_checkpoint,
    shuffle_partitions,
)

BROADCAST_LIMIT_SETTING = "spark.tablewise.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_BYTES_PER_FIELD = 12
_KEY_SAMPLE_FRACTION = 0.01
_BROADCAST_RIGHT_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

_known_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Check whether the size of ``df`` times ``copies`` is within the broadcast limit. Checkpoint sizes are cached."""
    size = _known_sizes.get(df)
    if size is None:
        size = df.agg(total_bytes(df)).first()[0]
        if is_checkpoint(df):
            _known_sizes[df] = size
    return size * copies <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``df`` in bytes for ``fits_broadcast``."""
    return zeroifnull(
        F.sum(
            lit(
                sum(
                    _estimate_bytes(named(field.name), field.dataType)
                    for field in df.schema
                )
            )
        )
    )


def with_known_size(df: DataFrame, n_bytes: int) -> DataFrame:
    """Cache a guaranteed upper bound on ``total_bytes`` to avoid computing it. The rows of ``df`` must not change."""
    _known_sizes[df] = n_bytes
    return df


def measured_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and record its size in the same pass, so ``fits_broadcast`` and ``has_rows`` trigger no job."""
    checkpointed, metrics = observed_checkpoint(df, size=total_bytes(df))
    return with_known_size(checkpointed, metrics["size"])


def has_rows(df: DataFrame) -> bool:
    """Check whether ``df`` is non-empty, using the cached size of a checkpoint when available."""
    return (
        _known_sizes[df] > 0
        if is_checkpoint(df) and df in _known_sizes
        else not df.isEmpty()
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return _BYTES_PER_FIELD + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, (StringType, BinaryType, ArrayType, MapType)):
        return _BYTES_PER_FIELD + zeroifnull(octet_length(value.cast("string")))
    return _BYTES_PER_FIELD


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limit; otherwise let Spark choose the join strategy."""
    return broadcast(df) if fits_broadcast(df) else df


def coalesce_if_small(df: DataFrame, *sources: DataFrame) -> DataFrame:
    """Coalesce ``df`` to one partition to avoid a shuffle if its ``sources`` are small enough to broadcast.

    Assumes that ``df`` is no larger than its sources combined.
    """
    return (
        df.coalesce(1)
        if all(fits_broadcast(source, len(sources)) for source in sources)
        else df
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting an exploded table, which Spark estimates at its pre-explode size."""
    return df.hint("merge")


def join_groups(
    df: DataFrame, groups: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-group values with null-safe equality, matching how ``groupBy`` treats null keys.

    Spark partitions a null-safe join by derived expressions, so no downstream aggregation relies on its partitioning
    and adaptive query execution can always split skewed keys. If ``by`` is empty, ``groups`` must have at most one
    row, which is attached as a scalar subquery.
    """
    if not by:
        return (
            df.withColumn("_only", groups.select(struct("*")).scalar())
            .select("*", "_only.*")
            .drop("_only")
        )
    aliases = {key: f"_group_{key}" for key in by}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(groups.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def enrich_join(
    facts: DataFrame, labels: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a fact table to the ``labels`` lookup table, using a broadcast join if it fits or else a salted join."""
    if how not in _BROADCAST_RIGHT_JOIN_TYPES:
        raise ValueError(
            f"Unknown join type {how!r}; use one of {_BROADCAST_RIGHT_JOIN_TYPES}."
        )
    if fits_broadcast(labels):
        return facts.join(broadcast(labels), list(on), how)
    return SaltedFacts(facts, on).join(labels, how, labels_are_large=True)


class SaltedFacts:
    """A fact table whose hot keys are salted across tasks. Joins replicate lookup rows only for those keys."""

    def __init__(self, facts: DataFrame, on: Sequence[str]) -> None:
        self._on = list(on)
        self._hot = broadcast(checkpoint(_find_hot_keys(facts, on)))
        # Prefer the id column: it distinguishes rows as well as a full-row hash and still allows column pruning.
        row_id = (
            col("id") if "id" in facts.columns and "id" not in on else row_hash(facts)
        )
        # The row ID spreads rows from one task, and the partition ID spreads duplicates. Both are stable on retry.
        self._facts = self._with_lane(
            facts, pmod(F.hash(row_id, spark_partition_id()), "_lanes")
        )

    def join(
        self, labels: DataFrame, how: str = "inner", labels_are_large: bool = False
    ) -> DataFrame:
        """Join the salted facts to ``labels``, replicating each lookup row once per salt value of its key."""
        replicated = self._with_lane(labels, expr("explode(sequence(0, _lanes - 1))"))
        replicated = never_broadcast(replicated) if labels_are_large else replicated
        return self._facts.join(replicated, [*self._on, "_lane"], how).drop("_lane")

    def _with_lane(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = join_groups(df, self._hot, self._on, "left").fillna(
            {"_lanes": 1}
        )
        return with_salt_counts.withColumn("_lane", salt).drop("_lanes")


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Sample ``facts`` to find hot keys and the number of salt values each needs.

    A key is hot if it exceeds one shuffle partition's share of the rows, so there are fewer hot keys than partitions.
    """
    counts = (
        facts.select(*on)
        .sample(_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*on)
        .agg(count("*").alias("_rows"))
    )
    row_fraction = col("_rows") / counts.agg(F.sum("_rows")).scalar()
    n_salts = ceil(row_fraction * shuffle_partitions(facts.sparkSession)).cast("int")
    return counts.select(*on, n_salts.alias("_lanes")).filter("_lanes > 1")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_key_sets(left: DataFrame, right: DataFrame, operation: str) -> DataFrame:
    """Compute the distinct ``union``, ``intersection`` or ``difference`` of two key tables in a single shuffle."""
    predicates = {
        "union": "true",
        "intersection": "_left AND _right",
        "difference": "NOT _right",
    }
    if operation not in predicates:
        raise ValueError(
            f"Unknown set operation {operation!r}; use one of {sorted(predicates)}."
        )
    combined = union_all(
        [
            left.withColumn("_from_left", lit(True)),
            right.withColumn("_from_left", lit(False)),
        ]
    )
    membership = combined.groupBy(*left.columns).agg(
        bool_or("_from_left").alias("_left"),
        bool_or(~col("_from_left")).alias("_right"),
    )
    return membership.filter(predicates[operation]).select(*left.columns)
