"""Regression models. Each is fitted on aggregates or by Spark ML, and scores rows inside the JVM."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    var_pop,
    when,
)

from tablewise.functions.columns import all_of
from tablewise.functions.missing import finite_or_null
from tablewise.operators.joins import join_groups
from tablewise.session import checkpoint

_COLLINEARITY_THRESHOLD = 1e-12
_POINTS_PER_TASK = 500_000
_MIN_TRAINING_TASKS = 8
_COPIES_PER_BUNDLE = 16_384


def _filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(all_of(finite_or_null(name).isNotNull() for name in columns))


def _is_non_constant(column: str) -> Column:
    """Compare min and max, since a variance merged across tasks may not be exactly 0 for a constant column."""
    return F.min(column) < F.max(column)


def line_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group, returning ``n``, ``slope``, ``intercept`` and ``r2``.

    A constant ``x`` leaves the line undefined (null). A constant ``y`` is fitted perfectly by a horizontal line.
    """

    def handle_constant_inputs(estimate: Column, fallback: Column) -> Column:
        return when(
            _is_non_constant(x), when(_is_non_constant(y), estimate).otherwise(fallback)
        )

    return (
        _filter_complete_rows(df, [x, y])
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            handle_constant_inputs(regr_slope(y, x), lit(0.0)).alias("slope"),
            handle_constant_inputs(regr_intercept(y, x), F.min(y).cast("double")).alias(
                "intercept"
            ),
            handle_constant_inputs(regr_r2(y, x), lit(1.0)).alias("r2"),
        )
    )


def scatter_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return distinct scatter plot points, each with its row count ``n`` and ``fitted`` value from ``line_fit``."""
    points = (
        _filter_complete_rows(df, [x, y]).groupBy(*by, x, y).agg(count("*").alias("n"))
    )
    joined_df = join_groups(
        points, line_fit(df, x, y, by).select(*by, "slope", "intercept"), by
    )
    return joined_df.select(
        *points.columns,
        (F.col("intercept") + F.col("slope") * F.col(x)).alias("fitted"),
    )


def category_effects(df: DataFrame, category: str, y: str) -> DataFrame:
    """Regress ``y`` on one-hot encoded categories, and return each category's row count ``n`` and ``effect``.

    The indicators are collinear with the intercept. The minimum-norm solution is each category's mean minus the
    unweighted mean of all category means, so two aggregations replace the design matrix.
    """
    valid_df = _filter_complete_rows(df, [y]).dropna(subset=[category])
    means = valid_df.groupBy(category).agg(count("*").alias("n"), avg(y).alias("_mean"))
    return means.select(
        category,
        "n",
        (F.col("_mean") - means.agg(avg("_mean")).scalar()).alias("effect"),
    )


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear regression model."""

    intercept: float
    coefficients: Mapping[str, float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` value of each row."""
        terms = [F.col(name) * weight for name, weight in self.coefficients.items()]
        return df.withColumn("predicted", sum(terms, lit(self.intercept)))


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit an ordinary least squares model with an intercept, or return ``None`` if there are no complete rows.

    A single aggregation computes the covariance matrix, whose size depends only on the number of features. Constant
    and collinear features are allowed, and do not change the predictions.
    """
    columns = [*features, target]
    moments = _filter_complete_rows(df, columns).agg(
        count("*").alias("n"),
        array(*[avg(F.col(name).cast("double")) for name in columns]).alias("means"),
        array(*[_is_non_constant(name) for name in features]).alias("varies"),
        array(
            *[array(*[covar_pop(row, col) for col in columns]) for row in features]
        ).alias("covariances"),
    )
    n, means, non_constant, covariances = moments.first()
    if n == 0:
        return None
    covariances = np.array(covariances)
    scale = np.divide(
        1,
        np.sqrt(np.diag(covariances)),
        out=np.zeros(len(features)),
        where=np.array(non_constant),
    )
    correlations = covariances[:, :-1] * np.outer(scale, scale)
    weights = (
        scale
        * np.linalg.lstsq(
            correlations, covariances[:, -1] * scale, rcond=_COLLINEARITY_THRESHOLD
        )[0]
    )
    return LinearModel(
        float(means[-1] - weights @ means[:-1]), dict(zip(features, weights.tolist()))
    )


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest, with the range of the targets that it was trained on."""

    forest: RandomForestRegressionModel
    features: Sequence[str]
    lowest: float
    highest: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` value of each row. Features must not be null."""
        scored_df = self.forest.transform(
            df.withColumn("_features", _vector(self.features))
        )
        # Clamp predictions, since floating-point error can push an average of leaf values outside the target range.
        clamped = least(greatest("predicted", lit(self.lowest)), lit(self.highest))
        return scored_df.withColumn("predicted", clamped).drop("_features")


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    seed: int,
    trees: int = 100,
    max_depth: int = 6,
    max_bins: int = 64,
) -> ForestModel | None:
    """Fit a random forest regressor, or return ``None`` if there are no complete rows.

    Spark draws bootstrap samples per task, so rows are repartitioned and sorted by value alone: the same rows and seed
    give the same forest regardless of input partitioning. Duplicate rows are sampled independently, and heavily
    duplicated rows are distributed across tasks in numbered batches.
    """
    columns = [*features, target]
    counts_df = checkpoint(
        _filter_complete_rows(df, columns)
        .groupBy(*columns)
        .agg(count("*").alias("_copies"))
    )
    n_rows, min_target, max_target = counts_df.agg(
        F.sum("_copies"), F.min(target), F.max(target)
    ).first()
    if not n_rows:
        return None
    n_partitions = max(_MIN_TRAINING_TASKS, math.ceil(n_rows / _POINTS_PER_TASK))
    batches = counts_df.withColumn(
        "_first", expr(f"explode(sequence(0L, _copies - 1, {_COPIES_PER_BUNDLE}))")
    )
    sorted_df = checkpoint(
        batches.repartition(n_partitions, *columns, "_first").sortWithinPartitions(
            *columns, "_first"
        )
    )
    train_df = sorted_df.selectExpr(
        "*",
        f"explode(sequence(1, least(_copies - _first, {_COPIES_PER_BUNDLE}))) AS _copy",
    )
    regressor = RandomForestRegressor(
        featuresCol="_features",
        labelCol=target,
        predictionCol="predicted",
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="all",
        seed=seed,
    )
    return ForestModel(
        regressor.fit(train_df.withColumn("_features", _vector(features))),
        features,
        min_target,
        max_target,
    )


def _vector(features: Sequence[str]) -> Column:
    return array_to_vector(array(*[F.col(name).cast("double") for name in features]))


def with_r2(df: DataFrame, target: str) -> DataFrame:
    """Add an ``r2`` column with the R-squared of ``predicted`` over all rows; it is 1 for a constant target."""
    unexplained_ratio = try_divide(
        avg((F.col(target) - F.col("predicted")) ** 2), var_pop(target)
    )
    return df.withColumn(
        "r2",
        df.agg(
            when(_is_non_constant(target), 1 - unexplained_ratio).otherwise(1.0)
        ).scalar(),
    )
