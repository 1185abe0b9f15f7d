"""Column-level expectations, evaluated separately for each group or batch of rows.

An expectation pairs a statistic with a predicate on its observed value. Statistics of the same kind share one pass
over the data, so a suite of plain aggregates needs only a single scan.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from tablewise.functions.columns import is_true, within
from tablewise.functions.missing import finite_or_null
from tablewise.operators.joins import union_all
from tablewise.operators.running import number_rows
from tablewise.operators.statistics import quantiles
from tablewise.session import checkpoint


class Statistic:
    """A metric computed for each group."""

    def pass_key(self) -> Hashable:
        """Return the batching key. Statistics with equal keys are computed in the same pass."""
        raise NotImplementedError

    def observe(
        self, df: DataFrame, by: Sequence[str], statistics: Mapping[str, Self]
    ) -> DataFrame:
        """Return at most one row per group, with a column for each of the ``statistics`` in this pass."""
        raise NotImplementedError


@dataclass(frozen=True)
class Aggregate(Statistic):
    """An arbitrary aggregate expression over one or more columns of a group."""

    expression: Column

    def pass_key(self) -> Hashable:
        return Aggregate

    def observe(
        self, df: DataFrame, by: Sequence[str], statistics: Mapping[str, Self]
    ) -> DataFrame:
        return df.groupBy(*by).agg(
            *[
                statistic.expression.alias(name)
                for name, statistic in statistics.items()
            ]
        )


@dataclass(frozen=True)
class Quantile(Statistic):
    """An exact, linearly interpolated quantile of a column."""

    column: str
    share: float

    def pass_key(self) -> Hashable:
        return Quantile, self.column

    def observe(
        self, df: DataFrame, by: Sequence[str], statistics: Mapping[str, Self]
    ) -> DataFrame:
        return quantiles(
            df,
            self.column,
            {name: statistic.share for name, statistic in statistics.items()},
            by,
        )


@dataclass(frozen=True)
class ColumnRule(Statistic):
    """A custom aggregate over a column's distinct values and their frequencies, excluding null and non-finite values.

    The frequency table loses only the row order, and can be aggregated for groups of any size.
    """

    column: str
    rule: Callable[[Column, Column], Column]

    def pass_key(self) -> Hashable:
        return type(self), self.column

    def aggregate(self) -> Column:
        """Return the aggregate expression that applies the rule to the frequency table."""
        return self.rule(col("value"), col("frequency"))

    def observe(
        self, df: DataFrame, by: Sequence[str], statistics: Mapping[str, Self]
    ) -> DataFrame:
        groups = _frequencies(df, self.column, by).groupBy(*by)
        return groups.agg(
            *[
                statistic.aggregate().alias(name)
                for name, statistic in statistics.items()
            ]
        )


@dataclass(frozen=True)
class PythonColumnRule(ColumnRule):
    """A ``ColumnRule`` written in Python that receives a pandas Series of frequencies indexed by sorted value.

    All distinct values of a group are processed in one task, so this suits low-cardinality columns. Use
    ``MergeableRule`` for high-cardinality columns.
    """

    rule: Callable[[pd.Series], float]

    def aggregate(self) -> Column:
        rule = self.rule

        def apply_rule(values: pd.Series, frequencies: pd.Series) -> float:
            return float(rule(frequencies.set_axis(values).sort_index()))

        return pandas_udf(apply_rule, "double")("value", "frequency")


@dataclass(frozen=True)
class MergeableRule(Statistic):
    """A column statistic written as a two-phase Python aggregation, so groups of any size are distributed over tasks.

    A group's sorted distinct values are split into chunks of at most ``piece_values``. ``summarize`` reduces a chunk,
    passed as for ``PythonColumnRule``, to a few numbers. ``merge`` receives a matrix with one row per chunk, in order.
    """

    column: str
    summarize: Callable[[pd.Series], Sequence[float]]
    merge: Callable[[np.ndarray], float]
    piece_values: int = 100_000

    def pass_key(self) -> Hashable:
        return MergeableRule, self.column, self.piece_values

    def observe(
        self, df: DataFrame, by: Sequence[str], statistics: Mapping[str, Self]
    ) -> DataFrame:
        numbered_df = number_rows(
            checkpoint(_frequencies(df, self.column, by)), ["value"], "_place", by
        )
        return (
            numbered_df.groupBy(*by, expr(f"_place div {self.piece_values} AS _piece"))
            .agg(
                sort_array(collect_list(struct("value", "frequency"))).alias("_counts")
            )
            .withColumns(
                {
                    name: _partial_summary(rule.summarize)
                    for name, rule in statistics.items()
                }
            )
            .groupBy(*by)
            .agg(
                sort_array(collect_list(struct("_piece", *statistics))).alias("_pieces")
            )
            .select(
                *by,
                *[
                    _merge_summaries(rule.merge, name)
                    for name, rule in statistics.items()
                ],
            )
        )


def _partial_summary(rule: Callable[[pd.Series], Sequence[float]]) -> Column:
    def summarize(values: pd.Series, frequencies: pd.Series) -> pd.Series:
        return pd.Series(
            [list(rule(pd.Series(*chunk))) for chunk in zip(frequencies, values)]
        )

    return pandas_udf(summarize, "array<double>")("_counts.value", "_counts.frequency")


def _merge_summaries(rule: Callable[[np.ndarray], float], name: str) -> Column:
    def merge(groups: pd.Series) -> pd.Series:
        return pd.Series(
            [rule(np.vstack(summaries)) for summaries in groups], dtype=float
        )

    return pandas_udf(merge, "double")(col("_pieces")[name]).alias(name)


def _frequencies(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    is_float = isinstance(df.schema[column].dataType, (FloatType, DoubleType))
    value = finite_or_null(column) if is_float else col(column)
    return (
        df.where(value.isNotNull())
        .groupBy(*by, value.alias("value"))
        .agg(count("*").alias("frequency"))
    )


@dataclass(frozen=True)
class Expectation:
    """A statistic and the predicate it must satisfy after rounding to ``decimals``. A null statistic fails.

    Several expectations may share a name; ``detail`` then distinguishes them.
    """

    name: str
    statistic: Statistic
    accepts: Callable[[Column], Column]
    detail: str = ""
    decimals: int | None = 6


def between(
    low: float | None = None, high: float | None = None
) -> Callable[[Column], Column]:
    """Return a predicate that checks whether an observed value is within inclusive bounds."""
    return lambda observed: within(observed, low, high)


def evaluate_suite(
    df: DataFrame, suite: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and expectation: ``n_rows``, ``check_name``, ``detail``, ``observed`` and ``passed``."""
    expectations = {
        f"_observed_{index}": expectation for index, expectation in enumerate(suite)
    }
    passes: dict[Hashable, dict[str, Statistic]] = defaultdict(
        dict, {Aggregate: {"n_rows": Aggregate(count("*"))}}
    )
    for name, expectation in expectations.items():
        passes[expectation.statistic.pass_key()][name] = expectation.statistic
    observed_df = union_all(
        next(iter(stats.values())).observe(df, by, stats) for stats in passes.values()
    )
    group_stats = observed_df.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in ["n_rows", *expectations]]
    )
    outcomes = [
        _evaluate_expectation(expectation, col(name).cast("double"))
        for name, expectation in expectations.items()
    ]
    return group_stats.select(*by, "n_rows", inline(array(*outcomes)))


def _evaluate_expectation(expectation: Expectation, observed: Column) -> Column:
    if expectation.decimals is not None:
        observed = F.round(observed, expectation.decimals)
    return struct(
        lit(expectation.name).alias("check_name"),
        lit(expectation.detail).alias("detail"),
        observed.alias("observed"),
        is_true(observed.isNotNull() & expectation.accepts(observed)).alias("passed"),
    )


def summarize_suite(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize ``evaluate_suite`` results per group: ``n_rows``, sorted ``failed`` check names and ``success``."""
    failed_checks = sort_array(collect_set(when(~col("passed"), col("check_name"))))
    return outcomes.groupBy(*by).agg(
        F.max("n_rows").alias("n_rows"),
        failed_checks.alias("failed"),
        bool_and("passed").alias("success"),
    )
