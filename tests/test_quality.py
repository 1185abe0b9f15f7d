"""Tests for data quality checks, contracts and expectations, with a focus on null and NaN handling."""

import math

import pytest
from pyspark.sql.functions import count

from tablewise.operators.quality import checks, expectations
from tablewise.operators.quality.contracts import (
    ColumnContract,
    TableContract,
    require_columns,
)
from tablewise.operators.quality.expectations import Expectation, between
from tests.support import assert_rows_equal, table


@pytest.fixture
def numbers(spark):
    return table(
        spark, "x DOUBLE", [(1.0,), (1.0,), (2.0,), (9.0,), (None,), (math.nan,)]
    )


def test_null_and_nan_handling_per_check(numbers):
    expected = [
        (checks.not_null("x"), 2),
        (checks.unique("x"), 2),
        (checks.unique("x", ignore_missing=True), 1),
        (checks.in_set("x", [1, 2]), 3),
        (checks.in_set("x", [1, 2], ignore_missing=True), 1),
        (checks.in_range("x", 1, 9), 2),
        (checks.in_range("x", 1, 9, ignore_missing=True), 0),
        (checks.compares("x", "le", 2), 1),
        (checks.satisfies("x", lambda value: int(value) % 2 == 1), 1),
    ]
    report = checks.run_checks(numbers, [check for check, _ in expected]).collect()
    assert [(row.n_failed, row.passed) for row in report] == [
        (n, n == 0) for _, n in expected
    ]


def test_failure_cases_lists_every_violation_per_row(spark):
    df = table(spark, "id INT, text STRING", [(1, "12"), (2, "x"), (2, "x"), (3, None)])
    failures_df = checks.failure_cases(
        df,
        [checks.converts("text", "int"), checks.compares("id", "lt", 3)],
        keep=["id"],
    )
    assert_rows_equal(
        failures_df,
        [
            *[("converts", "text", 2, None, "x")] * 2,
            ("converts", "text", 3, None, None),
            ("lt", "id", 3, 3.0, None),
        ],
    )


@pytest.mark.parametrize(
    "n_rows, passed", [(3, False), (4, True), (6, True), (7, False)]
)
def test_row_count_tolerance_is_inclusive(spark, n_rows, passed):
    report = TableContract([], row_count=5, row_tolerance=1, layout_checks=()).validate(
        spark.range(n_rows)
    )
    assert_rows_equal(report, [("row_count", "*", None, passed)])


def test_contract_enforcement_reports_all_failed_checks(spark):
    df = table(
        spark,
        "size STRING, id INT, weight STRING",
        [("S", 1, "heavy"), ("XL", 1, "light"), (None, 2, "")],
    )
    columns = [
        ColumnContract("id", "integer", is_unique=True),
        ColumnContract("size", "string", nullable=True, allowed=["S", "M"]),
        ColumnContract("weight", "float", low=0),
        ColumnContract("note", required=False),
    ]
    with pytest.raises(checks.ValidationError) as exc_info:
        TableContract(columns, layout_checks=["no_extra_columns"]).enforce(df)
    assert (
        str(exc_info.value)
        == "Failed checks: unique of id, values of size, dtype of weight."
    )
    with pytest.raises(checks.ValidationError):
        require_columns(df, ["id", "size", "weight"])


def test_evaluates_all_statistic_types_without_grouping(numbers):
    suite = [
        Expectation("rows", expectations.Aggregate(count("*")), between(6, 6)),
        Expectation("median", expectations.Quantile("x", 0.5), between(2)),
        Expectation(
            "distinct",
            expectations.ColumnRule("x", lambda value, frequency: count(value)),
            between(high=3),
        ),
        Expectation(
            "mode",
            expectations.PythonColumnRule("x", lambda counts: counts.idxmax()),
            between(1, 1),
        ),
    ]
    results_df = expectations.evaluate_suite(numbers, suite)
    expected = [
        ("rows", 6.0, True),
        ("median", 1.5, False),
        ("distinct", 3.0, True),
        ("mode", 1.0, True),
    ]
    assert_rows_equal(results_df.select("check_name", "observed", "passed"), expected)
    assert_rows_equal(
        expectations.summarize_suite(results_df), [(6, ["median"], False)]
    )


def test_expectation_fails_when_statistic_is_undefined(spark):
    df = table(spark, "key STRING, x DOUBLE", [(None, math.nan)])
    results_df = expectations.evaluate_suite(
        df, [Expectation("median", expectations.Quantile("x", 0.5), between())], ["key"]
    )
    assert_rows_equal(results_df, [(None, 1, "median", "", None, False)])
