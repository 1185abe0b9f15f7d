"""Descriptive statistics, for a whole table or per group. Null, NaN and infinite values are ignored.

Exact quantiles and ranks use cumulative counts over the distinct values, so no task has to hold an entire group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tablewise.functions.missing import finite_or_null
from tablewise.operators.joins import broadcast_if_small, join_groups
from tablewise.operators.running import (
    WHOLE_GROUP,
    RunningAggregate,
    running_sum,
    with_running_aggregates,
)
from tablewise.session import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame, measure: str, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Return the ``frequency`` of each distinct finite ``value`` per group, optionally weighting rows by ``weight``."""
    frequency = count("*") if weight is None else F.sum(weight)
    finite_df = df.filter(finite_or_null(measure).isNotNull())
    grouped = finite_df.groupBy(*by, col(measure).cast("double").alias("value"))
    return checkpoint(grouped.agg(frequency.alias("frequency")))


def with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], **extra_aggregates: RunningAggregate
) -> DataFrame:
    """Add the per-group cumulative frequency (``at_most``) and ``group_size`` to the output of ``value_counts``."""
    aggregates = {
        "at_most": running_sum("frequency"),
        "group_size": running_sum("frequency", WHOLE_GROUP),
    }
    return with_running_aggregates(
        counts, by, ["value"], **aggregates, **extra_aggregates
    )


def _quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    """Build quantile aggregates over cumulative counts, interpolating linearly at zero-based index ``p * (n - 1)``."""

    def interpolate_quantile(probability: float) -> Column:
        position = (col("group_size") - 1) * probability
        lower = F.min(when(col("at_most") > floor(position), col("value")))
        upper = F.min(when(col("at_most") > ceil(position), col("value")))
        return lower + (upper - lower) * F.max(position - floor(position))

    return [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]


def quantiles(
    df: DataFrame,
    measure: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for each non-empty group, with one column per probability."""
    return (
        with_cumulative_counts(value_counts(df, measure, by), by)
        .groupBy(*by)
        .agg(*_quantiles(probabilities))
    )


def describe(df: DataFrame, measure: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``count``, ``mean``, sample ``std``, ``min``, quartiles and ``max`` of each non-empty group."""
    value = col("value")
    frequency = col("frequency")
    counts = with_cumulative_counts(
        value_counts(df, measure, by),
        by,
        group_sum=running_sum(value * frequency, WHOLE_GROUP),
    )
    mean = col("group_sum") / col("group_size")
    return counts.groupBy(*by).agg(
        coalesce(F.sum(frequency), lit(0)).alias("count"),
        F.max(mean).alias("mean"),
        sqrt(
            try_divide(F.sum(frequency * (value - mean) ** 2), F.sum(frequency) - 1)
        ).alias("std"),
        F.min(value).alias("min"),
        *_quantiles(QUARTILES),
        F.max(value).alias("max"),
    )


def describe_approx(
    df: DataFrame,
    measure: str,
    by: Sequence[str] = (),
    accuracy: int = 10_000,
    with_total: bool = False,
) -> DataFrame:
    """Approximate ``describe`` in a single pass. Quartiles have a relative rank error of up to ``1 / accuracy``.

    ``with_total`` adds a grand total row in which the grouping columns are null.
    """
    finite_df = df.select(
        *by, finite_or_null(measure).cast("double").alias("value")
    ).filter("value IS NOT NULL")
    grouped = (
        finite_df.groupingSets([list(by), []], *by)
        if with_total and by
        else finite_df.groupBy(*by)
    )
    approx_quartiles = percentile_approx("value", list(QUARTILES.values()), accuracy)
    return grouped.agg(
        count("*").alias("count"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        *[approx_quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("value").alias("max"),
    )


@dataclass(frozen=True)
class BoxPlots:
    """Box plot data: ``boxes`` has one row per group; ``outliers`` has one per group and value, with its frequency."""

    boxes: DataFrame
    outliers: DataFrame


def box_plots(
    df: DataFrame, measure: str, by: Sequence[str] = (), iqr_multiplier: float = 1.5
) -> BoxPlots:
    """Compute box plot statistics, with fences ``iqr_multiplier`` interquartile ranges below Q1 and above Q3.

    Whiskers extend to the most extreme values within the fences, but never end inside the box. Values outside the
    fences are outliers.
    """
    counts = value_counts(df, measure, by)
    quartiles = checkpoint(
        with_cumulative_counts(counts, by).groupBy(*by).agg(*_quantiles(QUARTILES))
    )
    joined_df = join_groups(
        counts, broadcast_if_small(quartiles) if by else quartiles, by
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    below_fence = value < q1 - iqr_multiplier * (q3 - q1)
    above_fence = value > q3 + iqr_multiplier * (q3 - q1)
    boxes = joined_df.groupBy(*by).agg(
        F.sum("frequency").alias("n"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.min(least(when(~below_fence, value), q1)).alias("whisker_low"),
        F.max(greatest(when(~above_fence, value), q3)).alias("whisker_high"),
        F.sum(when(below_fence | above_fence, col("frequency")).otherwise(0)).alias(
            "n_outliers"
        ),
    )
    return BoxPlots(
        boxes,
        joined_df.filter(below_fence | above_fence).select(*by, "value", "frequency"),
    )


def spearman(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``spearman`` rank correlation per group. Ties get their average rank; constant columns yield null."""
    pairs = df.select(
        *by,
        finite_or_null(x).cast("double").alias("_x"),
        finite_or_null(y).cast("double").alias("_y"),
    )
    pair_counts = checkpoint(
        pairs.dropna(subset=["_x", "_y"])
        .groupBy(*by, "_x", "_y")
        .agg(count("*").alias("_rows"))
    )
    group_keys = [*by, "_axis"]
    unpivoted_df = pair_counts.unpivot(
        [*by, "_rows"], ["_x", "_y"], "_axis", "_coordinate"
    )
    counts = with_cumulative_counts(
        value_counts(unpivoted_df, "_coordinate", group_keys, weight=col("_rows")),
        group_keys,
    )
    # Subtract the group's mean rank from each average rank, so the sums below need no further centring.
    ranks = counts.withColumn("_rank", expr("at_most - (frequency + group_size) / 2"))
    for axis in ("_x", "_y"):
        axis_ranks = ranks.filter(col("_axis") == axis)
        axis_ranks = axis_ranks.select(
            *by, col("value").alias(axis), col("_rank").alias(f"{axis}_rank")
        )
        pair_counts = join_groups(pair_counts, axis_ranks, [*by, axis])
    denominator = expr(
        "sqrt(sum(_rows * _x_rank * _x_rank) * sum(_rows * _y_rank * _y_rank))"
    )
    return pair_counts.groupBy(*by).agg(
        try_divide(expr("sum(_rows * _x_rank * _y_rank)"), denominator).alias(
            "spearman"
        )
    )
