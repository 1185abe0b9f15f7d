"""Apply a user-defined Python function to each group of rows."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tablewise.session import target_parallelism


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable,
    schema: StructType | str,
    condense: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Group by ``keys``, apply ``func`` to each group, and combine the results, which must match ``schema``.

    ``func`` takes and returns a pandas DataFrame. If its type hints declare that it takes and returns an iterator of
    DataFrames, each group is streamed in batches and does not need to fit in memory.

    Each group runs in a single task, so reduce hot keys first, either by pre-aggregating or with ``condense``.
    ``condense`` runs in parallel on each input partition's share of a group and returns the rows that ``func`` needs.
    """
    if condense is not None:
        partial_groups = df.withColumn("_part", spark_partition_id()).groupBy(
            *keys, "_part"
        )
        df = partial_groups.applyInPandas(
            _wrap_without_part_column(condense), df.schema
        )
    # Python UDFs cost far more per row than the data size suggests, so small partitions must not be coalesced.
    return (
        df.repartition(target_parallelism(df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInPandas(func, schema)
    )


def _wrap_without_part_column(
    condense: Callable[[pd.DataFrame], pd.DataFrame],
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def condense_partial_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return condense(pdf.drop(columns="_part"))

    return condense_partial_group
