"""Downstream rollups of the census, which is partitioned by municipality and year."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tablewise.datasets import load
from tablewise.operators.joins import union_all
from tablewise.operators.partitions.dimensions import (
    DimensionMapping,
    Dimensions,
    last_key,
    dimension_from_list,
    dimension_from_table,
    paired_keys,
    roll_up,
)
from tablewise.session import checkpoint, run_concurrently

YEARS = (2020, 2021, 2022, 2023)
PERIODS = {"early": (2020, 2021, 2022), "late": (2022, 2023)}


def named_dimension_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the census partitions and rows read by each partition of four downstream assets, mapped by dimension."""
    schools = load(spark, data_dir, "schools").filter(
        col("municipio").rlike(r"\A[^|,\[\]]+\z")
    )
    row_counts = checkpoint(
        schools.groupBy(
            expr("municipio AS town"), expr("CAST(ano AS STRING) AS year")
        ).count()
    )
    towns = checkpoint(
        dimension_from_table(row_counts.selectExpr("town AS key").distinct())
    )
    years = dimension_from_list(spark, YEARS)
    year_period_pairs = union_all(
        dimension_from_list(spark, period_years).select(
            col("key").alias("parent_key"), lit(period).alias("child_key")
        )
        for period, period_years in PERIODS.items()
    )
    downstream_assets = {
        "periods": (
            {"place": towns, "period": dimension_from_list(spark, list(PERIODS))},
            [
                DimensionMapping("place", "town"),
                DimensionMapping("period", "year", paired_keys(year_period_pairs)),
            ],
        ),
        "current": (
            {"place": towns, "version": dimension_from_list(spark, ["draft", "final"])},
            [
                DimensionMapping("place", "town"),
                DimensionMapping("version", "year", last_key),
            ],
        ),
        "national": (
            {
                "census": years,
                "audience": dimension_from_list(spark, ["public", "internal"]),
            },
            [DimensionMapping("census", "year")],
        ),
        "towns": ({"town": towns}, [DimensionMapping("town", "town")]),
    }

    def build_rollup(
        asset_name: str, dimensions: Dimensions, mappings: list[DimensionMapping]
    ) -> DataFrame:
        aggregates = {"n_filled": count("*"), "n_rows": F.sum("count")}
        rollup_df = roll_up(
            row_counts,
            {"town": towns, "year": years},
            dimensions,
            mappings,
            **aggregates
        ).fillna(0)
        n_empty = expr("n_upstream - n_filled AS n_empty")
        return rollup_df.select(
            lit(asset_name).alias("asset_name"),
            "partition_key",
            "n_upstream",
            n_empty,
            "n_rows",
        )

    return union_all(
        run_concurrently(
            spark,
            *[
                partial(build_rollup, name, *asset)
                for name, asset in downstream_assets.items()
            ]
        )
    )
