"""Data quality rules for census deliveries."""

import unicodedata
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, rint, when
from pyspark.sql.types import StructType

from tablewise.datasets import SCHEMAS, load
from tablewise.functions.missing import finite_or_null
from tablewise.operators.quality import checks
from tablewise.operators.quality.contracts import (
    ColumnContract,
    TableContract,
    require_columns,
)
from tablewise.operators.quality.expectations import (
    Aggregate,
    ColumnRule,
    Expectation,
    MergeableRule,
    Quantile,
    between,
    evaluate_suite,
    summarize_suite,
)
from tablewise.sources.outputs import publish_output

ZONES = ("NORTE", "SUL", "LESTE", "OESTE", "CENTRO", "RURAL")
NAME_PREFIXES = ("Escola", "Creche", "Colégio", "Núcleo")
# Each municipality delivers its data once a year.
DELIVERY = ["municipio", "ano"]

CENSUS_CONTRACT = TableContract(
    columns=[
        ColumnContract("escola_id", "integer"),
        ColumnContract("ano", "string"),
        ColumnContract("nome", "string"),
        ColumnContract("bairro_zona", "string"),
        ColumnContract("professores_qtd", "float", low=0, high=500),
        ColumnContract("modalidade_inf", "boolean"),
        ColumnContract("atualizado_em", "datetime"),
        ColumnContract("turmas_qtd", "integer"),
        ColumnContract("telefone", "string", required=False),
    ],
    row_count=56_000,
    row_tolerance=5_000,
)


def school_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with missing, duplicate, unknown or out-of-range values."""
    suite = [
        checks.not_null("professores_qtd"),
        checks.unique("escola_id", scope=["ano"]),
        checks.in_set("bairro_zona", ZONES),
        checks.in_range("fundamental_qtd", 0, 2000),
        checks.unique("escola_id", scope=["ano"], ignore_missing=True).named(
            "unique_ignore_missing"
        ),
        checks.in_set("bairro_zona", ZONES, ignore_missing=True).named(
            "in_set_ignore_missing"
        ),
        checks.in_range("fundamental_qtd", 0, 2000, ignore_missing=True).named(
            "in_range_ignore_missing"
        ),
        checks.compares("infantil_qtd", "ge", 0).named("min"),
        checks.compares("infantil_qtd", "le", 1000).named("max"),
        checks.in_range(
            "atualizado_em", datetime(2021, 1, 1), datetime(2024, 1, 1)
        ).named("in_range_time"),
    ]
    return checks.run_checks(load(spark, data_dir, "schools"), suite).drop(
        "column_name"
    )


def school_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the census, read with its stored schema, against the contract and return each check's result."""
    report = CENSUS_CONTRACT.validate(load(spark, data_dir, "schools", as_stored=True))
    return report.select("check_name", "column_name", "passed", "n_failed")


def school_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that fails a check, with its school ID and year."""
    suite = [
        checks.compares("fundamental_qtd", "ge", 0),
        checks.compares("fundamental_qtd", "le", 2000),
        checks.compares("professores_qtd", "gt", 0),
        checks.compares("professores_qtd", "lt", 100),
        checks.compares("auxiliares_qtd", "ne", -1),
        checks.compares("infantil_qtd", "eq", rint("infantil_qtd")),
        checks.starts_with("nome", NAME_PREFIXES),
        checks.satisfies("nome", lambda name: unicodedata.is_normalized("NFC", name)),
    ]
    return checks.failure_cases(
        load(spark, data_dir, "schools"), suite, keep=["escola_id", "ano"]
    )


def _most_frequent_value_share(value: Column, frequency: Column) -> Column:
    """Return the mode's relative frequency, which is high if a municipality used a default value for many schools."""
    return F.max(frequency) / F.sum(frequency)


def school_aggregate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run aggregate and cross-column checks on each municipality's yearly delivery."""
    primary_total, preschool_total = [
        coalesce(F.sum(finite_or_null(name)), lit(0.0))
        for name in ("fundamental_qtd", "infantil_qtd")
    ]
    suite = [
        Expectation(
            "sum_order",
            Aggregate(primary_total - preschool_total),
            lambda difference: difference > 0,
        ),
        Expectation(
            "mean_range",
            Aggregate(avg(finite_or_null("professores_qtd"))),
            between(18, 23),
        ),
        Expectation(
            "custom",
            ColumnRule("professores_qtd", _most_frequent_value_share),
            between(high=0.1),
        ),
    ]
    results = evaluate_suite(load(spark, data_dir, "schools"), suite, DELIVERY)
    return results.select(*DELIVERY, "check_name", "observed", "passed")


def _lorenz_segment(schools_by_teachers: pd.Series) -> tuple[float, float, float]:
    """Return total schools, total teachers and twice the area under the Lorenz curve for a range of teacher counts."""
    school_counts = schools_by_teachers.to_numpy(float)
    teacher_totals = school_counts * schools_by_teachers.index.to_numpy(float)
    return (
        school_counts.sum(),
        teacher_totals.sum(),
        school_counts @ (2 * teacher_totals.cumsum() - teacher_totals),
    )


def _gini_coefficient(pieces: np.ndarray) -> float:
    """Merge Lorenz curve segments into the Gini coefficient of teachers per school.

    The result is 0 if teachers are evenly distributed and close to 1 if a single school has all of them.
    """
    school_counts, teacher_totals, areas = pieces.T
    offset_area = 2 * school_counts @ (teacher_totals.cumsum() - teacher_totals)
    return (
        1 - (areas.sum() + offset_area) / (school_counts.sum() * teacher_totals.sum())
        if teacher_totals.any()
        else 0.0
    )


def staffing_spread_checks(
    spark: SparkSession,
    data_dir: str,
    max_gini: float = 0.3,
    piece_values: int = MergeableRule.piece_values,
) -> DataFrame:
    """Check each delivery's Gini coefficient of teachers per school against ``max_gini``, using a custom Python rule.

    The Gini coefficient is not meaningful for negative values, so a separate check counts them.
    """
    teacher_count = finite_or_null("professores_qtd")
    schools = load(spark, data_dir, "schools").withColumn(
        "teachers", when(teacher_count >= 0, teacher_count)
    )
    gini_rule = MergeableRule(
        "teachers", _lorenz_segment, _gini_coefficient, piece_values
    )
    suite = [
        Expectation("gini", gini_rule, between(high=max_gini), decimals=9),
        Expectation(
            "negative_counts", Aggregate(count_if(teacher_count < 0)), between(high=0)
        ),
    ]
    return evaluate_suite(schools, suite, DELIVERY).select(
        *DELIVERY, "check_name", "observed", "passed"
    )


def expectation_gated_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Release each delivery's row count only if all expectations pass. Validation results are written to ``output``."""
    schools = load(spark, data_dir, "schools", as_stored=True)
    require_columns(schools, StructType.fromDDL(SCHEMAS["schools"]).names)
    teacher_count = finite_or_null("professores_qtd")
    suite = [
        Expectation("row_count", Aggregate(count("*")), between(5, 100_000)),
        Expectation(
            "not_null",
            Aggregate(avg(teacher_count.isNull().cast("int"))),
            between(high=0.05),
            decimals=None,
        ),
        Expectation("min", Aggregate(F.min(teacher_count)), between(1, 30)),
        Expectation("max", Aggregate(F.max(teacher_count)), between(10, 100)),
        Expectation("mean", Aggregate(avg(teacher_count)), between(15, 30)),
        Expectation("median", Quantile("professores_qtd", 0.5), between(15, 30)),
        *[
            Expectation(
                "quantiles",
                Quantile("professores_qtd", probability),
                between(4, 60),
                detail=str(probability),
            )
            for probability in (0.05, 0.25, 0.5, 0.75, 0.95)
        ],
        Expectation(
            "name_length", Aggregate(count_if(col("nome") == "")), between(high=0)
        ),
    ]
    results = publish_output(
        evaluate_suite(schools, suite, DELIVERY), output, "expectation_outcomes"
    )
    return summarize_suite(results, DELIVERY).withColumn(
        "released_rows", when(col("success"), col("n_rows"))
    )
