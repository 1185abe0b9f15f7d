"""Regression models that predict a school's teacher count from its enrolment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewise.datasets import load
from tablewise.operators.regression import fit_forest, fit_linear, with_r2
from tablewise.operators.transform import filter_between
from tablewise.session import checkpoint

FEATURES = ["fundamental_qtd", "infantil_qtd"]
TARGET = "professores_qtd"
PLAUSIBLE_RANGES = {
    "fundamental_qtd": (0, 2000),
    "infantil_qtd": (0, 2000),
    "professores_qtd": (0, 100),
}


def training_rows(schools: DataFrame) -> DataFrame:
    """Select the schools whose features and target are all within ``PLAUSIBLE_RANGES``."""
    return filter_between(schools, PLAUSIBLE_RANGES).select(
        "escola_id", "ano", *FEATURES, TARGET
    )


def _with_null_predictions(df: DataFrame) -> DataFrame:
    return df.withColumn("predicted", lit(None).cast("double"))


def teacher_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear regression and return the training rows with its predictions and R²."""
    training_df = training_rows(load(spark, data_dir, "schools"))
    model = fit_linear(training_df, FEATURES, TARGET)
    return with_r2(
        model.predict(training_df) if model else _with_null_predictions(training_df),
        TARGET,
    )


def teacher_forest_model(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Fit a 100-tree random forest and return the training rows with its predictions and R²."""
    training_df = training_rows(load(spark, data_dir, "schools"))
    model = fit_forest(training_df, FEATURES, TARGET, seed, trees=100)
    return with_r2(
        (
            checkpoint(model.predict(training_df))
            if model
            else _with_null_predictions(training_df)
        ),
        TARGET,
    )
