"""Tests that check statistics and models against pandas and NumPy, and approximations against their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablewise.datasets import load
from tablewise.operators import regression, statistics
from tablewise.operators.profile import profile_table
from tablewise.operators.sampling import sample_rows
from tablewise.plans.census.models import teacher_forest_model, teacher_linear_model
from tablewise.plans.history.events import event_log_profile, event_log_sample
from tablewise.plans.weather.readings import valid_readings
from tablewise.plans.weather.reports import temperature_summary_approx
from tests.support import assert_rows_equal, table

POINT_SCHEMA = "key STRING, x DOUBLE, y DOUBLE"
INVALID_POINTS = [
    ("a", None, 1.0),
    ("a", math.nan, 1.0),
    ("a", math.inf, 1.0),
    ("empty", None, None),
]


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 40, 300) / 2
    return pd.DataFrame(
        {
            "key": rng.choice(["a", "a", "b"], 300),
            "x": x,
            "y": x + rng.integers(0, 9, 300),
        }
    )


def with_invalid_points(spark, points):
    return table(
        spark, POINT_SCHEMA, [*points.itertuples(index=False), *INVALID_POINTS]
    )


def test_describe_matches_pandas(spark, points, at_any_size):
    expected = points.groupby("key")["x"].describe().astype({"count": int})
    assert_rows_equal(
        statistics.describe(with_invalid_points(spark, points), "x", ["key"]),
        expected.itertuples(),
    )


def test_spearman_uses_average_rank_for_ties(spark, points, at_any_size):
    expected = [
        (key, float(group.x.rank().corr(group.y.rank())))
        for key, group in points.groupby("key")
    ]
    assert_rows_equal(
        statistics.spearman(with_invalid_points(spark, points), "x", "y", ["key"]),
        expected,
    )


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    plots = statistics.box_plots(
        table(spark, "x DOUBLE", [(1.0,), (1.0,), (1.0,), (101.0,)]), "x"
    )
    assert_rows_equal(plots.boxes, [(4, 1.0, 1.0, 26.0, 1.0, 26.0, 1)])
    assert_rows_equal(plots.outliers, [(101.0, 1)])


def test_line_fit_handles_constant_columns(spark):
    rows = [("level", float(i), 0.1) for i in range(49)] + [
        ("upright", 0.1, float(i)) for i in range(49)
    ]
    fits = regression.line_fit(
        table(spark, POINT_SCHEMA, rows).repartition(5), "x", "y", ["key"]
    )
    assert_rows_equal(
        fits, [("level", 49, 0.0, 0.1, 1.0), ("upright", 49, None, None, None)]
    )


def test_category_effects_match_minimum_norm_least_squares_solution(spark, points):
    indicators = pd.get_dummies(points.key).astype(float)
    weights = np.linalg.lstsq(
        indicators - indicators.mean(), points.y - points.y.mean()
    )[0]
    effects = regression.category_effects(
        table(spark, POINT_SCHEMA, list(points.itertuples(index=False))), "key", "y"
    )
    assert_rows_equal(
        effects.select("key", "effect"), zip(indicators.columns, weights.tolist())
    )


def test_collinear_and_constant_features_do_not_change_predictions(spark, points):
    df = table(spark, POINT_SCHEMA, list(points.itertuples(index=False))).selectExpr(
        "*", "3 * x + 1 AS twin", "0.1D AS flat"
    )
    model = regression.fit_linear(df, ["x", "twin", "flat"], "y")
    expected = np.polyval(np.polyfit(points.x, points.y, 1), points.x)
    assert_rows_equal(
        model.predict(df).select("predicted"), [(value,) for value in expected.tolist()]
    )


def test_forest_predicts_held_out_rows_regardless_of_partitioning(spark):
    grid = [
        (a / 4, b / 4, 10 * math.sin(a / 4) + b / 4)
        for a in range(30)
        for b in range(29)
    ]
    schema_ddl = "a DOUBLE, b DOUBLE, y DOUBLE"
    train_df = table(spark, schema_ddl, grid[::2])
    test_df = table(spark, schema_ddl, grid[1::2])
    first_predictions, second_predictions = [
        regression.fit_forest(
            train_df.repartition(n_partitions), ["a", "b"], "y", seed=7, trees=20
        ).predict(test_df)
        for n_partitions in (1, 5)
    ]
    assert regression.with_r2(first_predictions, "y").first().r2 > 0.9
    assert_rows_equal(first_predictions, second_predictions.collect())


def test_teacher_forest_r2_is_comparable_to_linear_model(spark, data_dir):
    scored = teacher_forest_model(spark, data_dir).toPandas()
    teachers = scored.professores_qtd
    r2 = (
        1
        - ((teachers - scored.predicted) ** 2).sum()
        / ((teachers - teachers.mean()) ** 2).sum()
    )
    assert scored.r2.tolist() == pytest.approx([r2] * len(scored))
    assert r2 >= teacher_linear_model(spark, data_dir).first().r2 - 0.05
    assert scored.predicted.between(teachers.min(), teachers.max()).all()


@pytest.mark.parametrize("job", [teacher_linear_model, teacher_forest_model])
@pytest.mark.parametrize("n_rows", [0, 2])
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, job, n_rows):
    school = {"fundamental_qtd": 5.0, "infantil_qtd": 6.0, "professores_qtd": 0.7}
    table(spark, "schools", [{}, *[school] * n_rows]).write.parquet(
        f"{tmp_path}/schools.parquet"
    )
    assert_rows_equal(
        job(spark, str(tmp_path)).select("predicted", "r2"), [(0.7, 1.0)] * n_rows
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    readings = valid_readings(load(spark, data_dir, "temperatures")).toPandas()
    groups = {
        None: readings.temperature_f,
        **dict(list(readings.groupby("station").temperature_f)),
    }
    summaries = temperature_summary_approx(spark, data_dir).collect()
    assert len(summaries) == len(groups)
    for summary in summaries:
        values = np.sort(groups[summary.station])
        exact_stats = len(values), values.mean(), values[0], values[-1]
        assert (
            summary.n,
            summary.mean_f,
            summary.min_f,
            summary.max_f,
        ) == pytest.approx(exact_stats)
        for name, quantile in statistics.QUARTILES.items():
            ranks = np.flatnonzero(values == summary[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_event_log_profile_matches_pandas(spark, data_dir):
    event_log = pd.read_parquet(f"{data_dir}/event_logs.parquet")
    profile = event_log_profile(spark, data_dir).collect()
    assert [(row.column_no, row.column_name) for row in profile] == list(
        enumerate(event_log.columns, start=1)
    )
    for row in profile:
        column = event_log[row.column_name]
        assert (row.n_rows, row.n_nulls) == (len(column), column.isna().sum())
        assert row.max_length == (
            column.str.len().max() if row.data_type == "string" else None
        )
        assert row.approx_distinct == pytest.approx(column.nunique(), rel=0.03)


def test_profiles_empty_table_with_custom_metric(spark):
    profile = profile_table(
        table(spark, "a STRING", []), {"n_filled": lambda field: count(field.name)}
    )
    assert_rows_equal(profile, [("a", 1, "string", 0, 0, None, 0, 0)])


def test_event_log_sample_matches_sampling_fraction_per_event_type(spark, data_dir):
    counts = dict(
        load(spark, data_dir, "event_logs").groupBy("event_type").count().collect()
    )
    samples = event_log_sample(spark, data_dir)
    for method, event_type, n_sampled in (
        samples.groupBy("method", "event_type").sum("copies").collect()
    ):
        assert (
            abs(n_sampled - 0.1 * counts[event_type])
            <= 2 * math.sqrt(counts[event_type]) + 3
        ), method
    assert_rows_equal(
        samples.groupBy("method").agg(F.max("copies") > 1),
        [("with", True), ("without", False)],
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    def collect_sample(n_partitions, seed):
        return sorted(
            sample_rows(
                spark.range(2000, numPartitions=n_partitions),
                ["id"],
                2.5,
                seed,
                replace=True,
            ).collect()
        )

    assert (
        collect_sample(1, seed=1)
        == collect_sample(7, seed=1)
        != collect_sample(7, seed=2)
    )
    assert sum(row.copies for row in collect_sample(3, seed=1)) == pytest.approx(
        5000, rel=0.05
    )


@pytest.mark.parametrize("n_distinct", [200, 2])
def test_forest_trains_on_duplicate_rows_regardless_of_partitioning(spark, n_distinct):
    distinct_features = [(float(n % 20), float(n // 20)) for n in range(n_distinct)]
    rows = [
        (a, b, 2 * a + b)
        for a, b in distinct_features * (200 // n_distinct) + [(90.0, 90.0)] * 100
    ]
    df = table(spark, "a DOUBLE, b DOUBLE, y DOUBLE", rows)
    first_predictions, second_predictions = [
        regression.fit_forest(
            df.repartition(n_partitions), ["a", "b"], "y", seed=7, trees=20
        ).predict(df)
        for n_partitions in (1, 5)
    ]
    assert regression.with_r2(first_predictions, "y").first().r2 > 0.99
    assert_rows_equal(first_predictions, second_predictions.collect())
