"""Range partitioning and file layout that enable data skipping in later scans."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    expr,
    least,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tablewise.functions.columns import literal, named, row_hash
from tablewise.functions.times import epoch_micros, from_epoch_micros
from tablewise.operators.joins import fits_broadcast, join_groups, measured_checkpoint
from tablewise.operators.ordered_joins import asof_join
from tablewise.operators.running import (
    PREVIOUS_ROW,
    running_sum,
    with_bucket_indices,
    with_running_aggregates,
)
from tablewise.session import target_parallelism, checkpoint

_BOUNDARY_ACCURACY = 100
# Widths, in bytes, of the types narrower than 8 bytes.
_NARROW_TYPE_BYTES = {
    "boolean": 1,
    "byte": 1,
    "short": 2,
    "integer": 4,
    "float": 4,
    "date": 4,
}


def compute_range_boundaries(df: DataFrame, key: str, n_ranges: int) -> list:
    """Return boundaries that split a numeric or temporal key into at most ``n_ranges`` ranges of similar row count."""
    if n_ranges < 2:
        return []
    quantiles = [index / n_ranges for index in range(1, n_ranges)]
    boundaries = df.agg(
        percentile_approx(key, quantiles, _BOUNDARY_ACCURACY * n_ranges)
    ).first()[0]
    return sorted(set(boundaries or []))


def range_number(key: str, boundaries: Sequence[Any]) -> Column:
    """Return the zero-based index of the range containing ``key``. Each boundary is an inclusive lower bound."""
    sorted_boundaries = sorted(boundaries)

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        in_upper_half = col(key) >= literal(sorted_boundaries[mid])
        return when(in_upper_half, binary_search(mid + 1, high)).otherwise(
            binary_search(low, mid)
        )

    return binary_search(0, len(sorted_boundaries))


def repartition_by_range(
    df: DataFrame, key: str, boundaries: Sequence[Any], output_col: str = "range_no"
) -> DataFrame:
    """Add each row's ``range_number``, then repartition and sort by range and key.

    A row hash breaks ties, so a range or even a single hot key can span multiple partitions.
    """
    with_range = df.withColumn(output_col, range_number(key, boundaries))
    return with_range.repartitionByRange(
        output_col, key, row_hash(df)
    ).sortWithinPartitions(output_col, key)


def repartition_by_period(df: DataFrame, ts_col: str, period: timedelta) -> DataFrame:
    """Add ``period_start`` and ``period_no``, then repartition and sort by timestamp.

    Periods are aligned to the Unix epoch and numbered from the earliest row's period, counting empty periods. Rows
    with a null timestamp have no period. As with ranges, a large period can span multiple partitions.
    """
    period_micros = period // timedelta(microseconds=1)
    if period_micros < 1:
        raise ValueError("A period must have a positive length.")
    start_micros = epoch_micros(ts_col) - pmod(epoch_micros(ts_col), lit(period_micros))
    min_start_micros = df.agg(F.min(start_micros)).first()[0] or 0
    period_no = call_function(
        "div", start_micros - min_start_micros, lit(period_micros)
    )
    with_period = df.withColumns(
        {"period_start": from_epoch_micros(start_micros), "period_no": period_no}
    )
    return with_period.repartitionByRange(ts_col, row_hash(df)).sortWithinPartitions(
        "period_no", ts_col
    )


def spread_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to full parallelism ahead of an expensive operation, regardless of the current data size.

    Partitioning by a hash of the keys stops Spark from reusing an earlier shuffle whose small partitions it coalesced.
    """
    return df.repartition(target_parallelism(df.sparkSession), xxhash64(*keys))


def row_bytes(df: DataFrame) -> Column:
    """Estimate row size: byte length for strings, binaries and stringified nested values, and type width otherwise."""

    def estimate_field_bytes(field: StructField) -> Column:
        value = named(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)) or not isinstance(
            data_type, AtomicType
        ):
            return zeroifnull(octet_length(value.cast("string")))
        return when(value.isNull(), 0).otherwise(
            _NARROW_TYPE_BYTES.get(data_type.typeName(), 8)
        )

    return sum(map(estimate_field_bytes, df.schema), lit(0).cast("long"))


def repartition_by_size(
    df: DataFrame, key: str, part_bytes: int, row_size: Column | None = None
) -> DataFrame:
    """Split rows, ordered by ``key``, into sorted parts of about ``part_bytes``, each within one Spark partition.

    Adds a consecutive, zero-based ``part_no``. A part ends at the row where the cumulative ``row_size`` (default
    ``row_bytes``) reaches the next multiple of ``part_bytes``. A part therefore exceeds the target by less than its
    last row, and two adjacent parts together exceed it unless one is the final part. Rows with the same key may be
    split across parts, but identical rows stay together.

    Boundaries are computed from keys and sizes only. If they fit in a broadcast, full rows are shuffled only once.
    """
    if part_bytes < 1:
        raise ValueError("A part must have a positive size.")
    with_sort_key = df.withColumn(
        "_rank", struct(named(key).alias("key"), row_hash(df).alias("tie"))
    )
    # Cap the size at one full part, so an oversized row ends its part without skipping a part number.
    capped_size = least(
        F.sum(row_bytes(df) if row_size is None else row_size), lit(part_bytes)
    )
    sizes = checkpoint(with_sort_key.groupBy("_rank").agg(capped_size.alias("_weight")))
    offsets = with_running_aggregates(
        sizes, [], ["_rank"], _before=running_sum("_weight", PREVIOUS_ROW)
    )
    parts = offsets.groupBy(expr(f"zeroifnull(_before) div {part_bytes} AS part_no"))
    lower_bounds = measured_checkpoint(parts.agg(F.min("_rank").alias("_opening")))
    if fits_broadcast(lower_bounds):
        boundaries = lower_bounds.filter("part_no > 0").agg(
            sort_array(collect_list("_opening")).alias("_borders")
        )
        with_boundaries = join_groups(with_sort_key, checkpoint(boundaries), [])
        with_part_no = with_bucket_indices(
            with_boundaries, lower_bounds.count(), part_no=("_borders", "_rank")
        )
    else:
        with_part_no = asof_join(with_sort_key, lower_bounds, [], "_rank", "_opening")
    result = with_part_no.select(*map(named, df.columns), col("part_no").cast("long"))
    return result.repartition("part_no").sortWithinPartitions("part_no", named(key))


def lay_out_for_folders(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to write fewer files. Large partitions are still split across tasks.

    Partition directory names cannot distinguish an empty string from null, so an empty string in a partition column
    fails the write.
    """
    if not partition_by:
        return df
    string_cols = [
        name for name, dtype in df.dtypes if name in partition_by and dtype == "string"
    ]
    for name in string_cols:
        error_expr = raise_error(
            f"The partition column {name} holds empty text, which would be read back as null."
        )
        df = df.withColumn(name, when(col(name) == "", error_expr).otherwise(col(name)))
    return df.hint("rebalance", *[col(name) for name in partition_by])
