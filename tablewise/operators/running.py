"""Running aggregates over ordered rows, for groups of any size.

A plain window processes each group in a single task. Here a large group is first range-partitioned into chunks at
sampled split points. The window runs on each chunk, and the aggregate of the preceding chunks is joined in from a
small offset table with one row per chunk. The split points affect only parallelism, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablewise.functions.columns import ColumnOrName, as_column
from tablewise.operators.joins import join_groups
from tablewise.session import observed_checkpoint, shuffle_partitions

MIN_CHUNK_ROWS_SETTING = "spark.tablewise.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 8192

# Upper bounds for an aggregate's window frame, which always starts at the group's first row.
PREVIOUS_ROW = -1
CURRENT_ROW = Window.currentRow
WHOLE_GROUP = Window.unboundedFollowing

_CHUNKS_PER_TASK = 8


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate within a group, with a function that merges the partial results of two chunks."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    until: int

    def over(self, window: WindowSpec) -> Column:
        """Return the running aggregate within a single chunk."""
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, self.until)
        )

    def carried(self, chunk_total: Column, window: WindowSpec) -> Column:
        """Return the offset that the group's other chunks contribute to the aggregate."""
        preceding_total = self.aggregate(chunk_total).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.until != WHOLE_GROUP:
            return preceding_total
        return self.merge(
            preceding_total,
            self.aggregate(chunk_total).over(window.rowsBetween(1, WHOLE_GROUP)),
        )


def running_sum(value: ColumnOrName, frame_end: int = CURRENT_ROW) -> RunningAggregate:
    """Define a running sum of non-null values."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda left, right: coalesce(left + right, left, right),
        frame_end,
    )


def running_count(
    condition: Column | None = None, frame_end: int = CURRENT_ROW
) -> RunningAggregate:
    """Define a running count of all rows, or of those that match ``condition``."""
    return running_sum(
        lit(1) if condition is None else when(condition, 1).otherwise(0), frame_end
    )


def running_max(value: ColumnOrName, frame_end: int = CURRENT_ROW) -> RunningAggregate:
    """Define a running maximum of non-null values."""
    return RunningAggregate(as_column(value), F.max, greatest, frame_end)


def running_min(value: ColumnOrName, frame_end: int = CURRENT_ROW) -> RunningAggregate:
    """Define a running minimum of non-null values."""
    return RunningAggregate(as_column(value), F.min, least, frame_end)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of ``by``, in ascending ``order`` with nulls first.

    Rows with equal sort keys cannot be split across chunks, so aggregate them first or add a tie-breaker. ``df`` is
    read up to three times; checkpoint it if it is expensive to compute.
    """
    sort_key = struct(
        *[as_column(key).alias(f"key_{index}") for index, key in enumerate(order)]
    )
    splits, metrics = observed_checkpoint(
        _compute_split_points(df.select(*by, sort_key.alias("_position")), by),
        n=count("*"),
    )
    if by and not metrics["n"]:
        group_window = Window.partitionBy(*by).orderBy(*order)
        return df.withColumns(
            {name: agg.over(group_window) for name, agg in aggregates.items()}
        )

    joined_df = join_groups(
        df.withColumn("_position", sort_key),
        broadcast(splits) if by else splits,
        by,
        "left",
    )
    chunked_df = with_bucket_indices(
        joined_df, _max_split_points(df), _piece=("_cuts", "_position")
    ).drop("_position", "_cuts")
    chunk_window = Window.partitionBy(*by, "_piece").orderBy(*order)
    return (
        chunked_df.withColumns(
            {f"_own_{name}": agg.over(chunk_window) for name, agg in aggregates.items()}
        )
        .join(
            broadcast(_compute_chunk_offsets(chunked_df, aggregates)),
            ["_cut_group", "_piece"],
            "left",
        )
        .select(
            *df.columns,
            *[
                agg.merge(col(f"_carried_{name}"), col(f"_own_{name}")).alias(name)
                for name, agg in aggregates.items()
            ],
        )
    )


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str,
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers, across the whole table or within each group."""
    return with_running_aggregates(df, by, order, **{name: running_count()}).withColumn(
        name, col(name) + (start - 1)
    )


def with_bucket_indices(
    df: DataFrame, max_splits: int, **searches: tuple[str, str]
) -> DataFrame:
    """Add a bucket index for each named (sorted array, value) pair: the count of entries <= value, by binary search.

    Each search step is a separate projection. Whole-stage codegen fuses these with the preceding join, so the split
    points are read in place; a higher-order function would prevent this and copy the array for every row.
    """
    df = df.withColumns(dict.fromkeys(searches, lit(0)))
    for stride in (1 << bit for bit in reversed(range(max_splits.bit_length()))):
        next_indices = {
            name: expr(
                f"{name} + IF(try_element_at({splits}, {name} + {stride}) <= {value}, {stride}, 0)"
            )
            for name, (splits, value) in searches.items()
        }
        df = df.withColumns(next_indices)
    return df


def _max_split_points(df: DataFrame) -> int:
    return _CHUNKS_PER_TASK * shuffle_partitions(df.sparkSession)


def _compute_split_points(sort_keys: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sample sorted split points for each group large enough to split, capped at a few per task in total."""
    min_chunk_rows = int(
        sort_keys.sparkSession.conf.get(
            MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS)
        )
    )
    row_hash = xxhash64(*sort_keys.columns)
    return (
        sort_keys.filter(row_hash % min_chunk_rows == 0)
        .orderBy(row_hash)
        .limit(_max_split_points(sort_keys))
        .groupBy(*by)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
        .filter(size("_cuts") >= _CHUNKS_PER_TASK)
        .withColumn("_cut_group", monotonically_increasing_id())
    )


def _compute_chunk_offsets(
    chunked_df: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Return each chunk's offsets from the other chunks in its split group: roughly one row per split point."""
    chunk_totals = (
        chunked_df.filter("_cut_group IS NOT NULL")
        .groupBy("_cut_group", "_piece")
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    group_window = Window.partitionBy("_cut_group").orderBy("_piece")
    offsets = [
        agg.carried(col(name), group_window).alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    ]
    return chunk_totals.select("_cut_group", "_piece", *offsets)
