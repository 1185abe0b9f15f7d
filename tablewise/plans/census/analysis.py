"""Analysis of enrolment distribution by zone and school level, and of preschool staffing."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct, when

from tablewise.datasets import SCHEMAS, load
from tablewise.functions.missing import finite_or_null
from tablewise.operators.joins import join_groups, union_all
from tablewise.operators.regression import line_fit, scatter_fit
from tablewise.operators.statistics import BoxPlots, box_plots, describe, spearman
from tablewise.operators.transform import derive_columns, fill_and_cast, stack_measures
from tablewise.session import checkpoint, run_concurrently
from tablewise.sources.files import read_files
from tablewise.sources.outputs import OutputFolder, Release, publish_output

LEVELS = {"fundamental_qtd": "fundamental", "infantil_qtd": "infantil"}
BOTH_LEVELS = "both"


def stacked_enrolment(schools: DataFrame) -> DataFrame:
    """Unpivot both enrolment counts into rows of ``qtd``, ``bairro_zona`` and school level ``tipo``."""
    return stack_measures(schools, ["bairro_zona"], LEVELS, "tipo", "qtd").select(
        "qtd", "bairro_zona", "tipo"
    )


def _enrolment_with_combined_level(schools: DataFrame) -> DataFrame:
    return stacked_enrolment(schools).withColumn(
        "tipo", explode(array("tipo", lit(BOTH_LEVELS)))
    )


def enrolment_plots(schools: DataFrame) -> BoxPlots:
    """Compute enrolment box plots per non-null zone, for each level and for both levels combined."""
    return box_plots(
        _enrolment_with_combined_level(schools.dropna(subset=["bairro_zona"])),
        "qtd",
        ["bairro_zona", "tipo"],
    )


def preschool_staff(schools: DataFrame) -> DataFrame:
    """Return each preschool's municipality and integer ``teachers`` and ``assistants`` counts (0 if missing)."""
    staff = schools.filter("modalidade_inf").selectExpr(
        "municipio", "professores_qtd AS teachers", "auxiliares_qtd AS assistants"
    )
    return fill_and_cast(staff, 0, {"teachers": "bigint", "assistants": "bigint"})


def _staffing_regression(schools: DataFrame, by: list[str]) -> DataFrame:
    staff = preschool_staff(schools)
    regression_df = join_groups(
        line_fit(staff, "teachers", "assistants", by),
        spearman(staff, "teachers", "assistants", by),
        by,
    )
    return regression_df.select(*by, "n", "spearman", "slope", "intercept", "r2")


def _unpivot_statistics(stats_df: DataFrame) -> DataFrame:
    stat_columns = [
        col(name).cast("double") for name in stats_df.columns if name != "subject"
    ]
    return stats_df.select("subject", *stat_columns).unpivot(
        "subject", None, "statistic", "figure"
    )


def _enrolment_statistics(schools: DataFrame) -> DataFrame:
    subject_by_level = {level: column for column, level in LEVELS.items()} | {
        BOTH_LEVELS: "qtd"
    }
    level_stats = describe(_enrolment_with_combined_level(schools), "qtd", ["tipo"])
    stats_struct = struct(*level_stats.drop("tipo").columns)
    # Aggregate to a single row before unpivoting, so subjects with no values still appear in the output.
    aggregates = [
        F.max(when(col("tipo") == level, stats_struct)).alias(name)
        for level, name in subject_by_level.items()
    ]
    subject_stats = level_stats.agg(*aggregates).unpivot([], None, "subject", "figures")
    return _unpivot_statistics(
        subject_stats.select("subject", "figures.*").fillna({"count": 0})
    )


def _staffing_statistics(schools: DataFrame) -> DataFrame:
    staffing = _staffing_regression(schools, by=[]).withColumnRenamed("n", "count")
    return _unpivot_statistics(staffing.withColumn("subject", lit("preschool_staff")))


def census_statistics(schools: DataFrame) -> DataFrame:
    """Summarize each enrolment count and preschool staffing as rows of ``subject``, ``statistic`` and ``figure``."""
    tasks = [
        partial(_enrolment_statistics, schools),
        partial(_staffing_statistics, schools),
    ]
    return union_all(run_concurrently(schools.sparkSession, *tasks))


def run_census_report(
    spark: SparkSession, source: str, output: str, **reader_options: Any
) -> DataFrame:
    """Analyse a census of semicolon-separated files into an output folder, and return its ``census_figures``.

    The folder gets the stacked enrolment, the figures of the box plots and the scatter plot, the schools that offer
    each level, and the summary. A rerun replaces all of them together, or none if it fails.
    """
    schools = checkpoint(
        read_files(
            spark, source, "csv", SCHEMAS["schools"], **{"sep": ";", **reader_options}
        )
    )

    def write_box_plots(release: Release) -> None:
        plots = enrolment_plots(schools)
        plot_names_sql = (
            f"IF(tipo = '{BOTH_LEVELS}', array('combined'), array(tipo, 'by_level'))"
        )
        release.write(
            plots.boxes.withColumn("plot", explode(expr(plot_names_sql))),
            "box_plots",
            partition_by=["plot"],
        )
        release.write(plots.outliers, "outliers")

    with OutputFolder(spark, output).release() as release:
        summary_df, *_ = run_concurrently(
            spark,
            lambda: release.write(census_statistics(schools), "summary"),
            lambda: write_box_plots(release),
            lambda: release.write(stacked_enrolment(schools), "stacked_enrolment"),
            lambda: release.write(schools.filter("modalidade_fund"), "primary_schools"),
            lambda: release.write(schools.filter("modalidade_inf"), "preschools"),
            lambda: release.write(
                scatter_fit(preschool_staff(schools), "teachers", "assistants"),
                "staff_scatter",
            ),
        )
    return summary_df


def enrolment_boxplots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return enrolment box plot statistics by zone and level, and write the outliers to ``output``."""
    plots = enrolment_plots(load(spark, data_dir, "schools"))
    publish_output(plots.outliers, output, "enrolment_outliers")
    return plots.boxes


def enrolment_summary_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics of enrolment for each year, zone and level."""
    enrolment = stack_measures(
        load(spark, data_dir, "schools"), ["ano", "bairro_zona"], LEVELS, "tipo", "qtd"
    )
    return describe(enrolment, "qtd", ["ano", "bairro_zona", "tipo"])


def preschool_staff_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter plot points and regression line of assistants against teachers in preschools."""
    return scatter_fit(
        preschool_staff(load(spark, data_dir, "schools")), "teachers", "assistants"
    )


def staffing_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation and regression of preschool assistants on teachers for each municipality."""
    return _staffing_regression(load(spark, data_dir, "schools"), by=["municipio"])


def enrolment_sum_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's total enrolment across both levels, and the square of that total."""
    expressions = {
        "pupils": finite_or_null("fundamental_qtd") + finite_or_null("infantil_qtd"),
        "pupils_sq": expr("pupils * pupils"),
    }
    return derive_columns(load(spark, data_dir, "schools"), expressions).select(
        "escola_id", "ano", *expressions
    )
