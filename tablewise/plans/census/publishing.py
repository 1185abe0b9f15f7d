"""Publish census data with data quality checks and a quarantine for invalid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewise.datasets import load
from tablewise.functions.columns import any_of
from tablewise.operators.joins import union_all
from tablewise.operators.quality import checks
from tablewise.plans.census.quality import ZONES
from tablewise.sources.outputs import OutputFolder

PUBLICATION_CHECKS = (
    checks.not_null("escola_id"),
    checks.in_set("bairro_zona", ZONES, ignore_missing=True),
    checks.in_range("professores_qtd", 0, 500, ignore_missing=True),
)


def audited_census_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Publish the census, quarantining invalid rows if validation fails, and return audit results for both outputs.

    Check failures are counted during the write, so a census that passes validation is read only once. If the fraction
    of rows failing a check exceeds ``tolerance``, that write is never visible to readers. All invalid rows are then
    written to ``quarantine`` and the valid rows to ``schools``, in a single release.
    """
    schools_df = load(spark, data_dir, "schools")
    output_folder = OutputFolder(spark, output)

    def publish(held_back: Column) -> None:
        with output_folder.release() as release:
            release.write(
                schools_df.filter(~held_back),
                "schools",
                checks=PUBLICATION_CHECKS,
                tolerance=tolerance,
            )
            release.write(
                schools_df.filter(held_back),
                "quarantine",
                checks=PUBLICATION_CHECKS,
                tolerance=1.0,
            )

    try:
        publish(held_back=lit(False))
    except checks.ValidationError:
        publish(
            held_back=any_of(check.fails(schools_df) for check in PUBLICATION_CHECKS)
        )
    output_names = ("schools", "quarantine")
    audits_df = union_all(
        output_folder.audits(name).select(lit(name).alias("output_name"), "*")
        for name in output_names
    )
    return audits_df.filter(
        col("release_no") == output_folder.releases.record()["release_no"]
    ).drop("release_no")
