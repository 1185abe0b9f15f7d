"""Datasets stored in Hive-style partition directories, nested in sorted order of dimension name."""

import re
from collections.abc import Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from tablewise.operators.layout import lay_out_for_folders
from tablewise.operators.partitions.spine import KEY_SEPARATOR
from tablewise.sources.files import write_files

# Characters that Spark escapes as %XX in partition directory names.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_partition_folders(
    df: DataFrame, base_path: str, dimensions: Collection[str]
) -> None:
    """Overwrite the partitions present in ``df``, one directory each, leaving other partitions unchanged."""
    partition_cols = sorted(dimensions)
    partitioned_df = lay_out_for_folders(df, partition_cols)
    write_files(
        partitioned_df,
        base_path,
        "parquet",
        "overwrite",
        partition_cols,
        partitionOverwriteMode="dynamic",
    )


def read_partition_folders(
    spark: SparkSession,
    base_path: str,
    schema: StructType,
    dimensions: Collection[str],
    partition_keys: Collection[str],
    allow_missing: bool = False,
) -> DataFrame:
    """Read the given partitions and add a ``partition_key`` column, without listing any other directories.

    A partition key is the dimension values joined with ``|``, ordered by dimension name.
    """
    partition_cols = sorted(dimensions)
    paths_by_key = {
        key: _folder(base_path, partition_cols, key) for key in partition_keys
    }
    missing_keys = [
        key
        for key, path in paths_by_key.items()
        if not _partition_exists(spark, path, schema)
    ]
    if missing_keys and not allow_missing:
        raise FileNotFoundError(f"{base_path} has no partitions {missing_keys}.")
    paths = [path for key, path in paths_by_key.items() if key not in missing_keys]
    df = (
        spark.read.load(paths, "parquet", schema, basePath=base_path)
        if paths
        else spark.createDataFrame([], schema)
    )
    return df.withColumn("partition_key", concat_ws(KEY_SEPARATOR, *partition_cols))


def _folder(base_path: str, partition_cols: Sequence[str], key: str) -> str:
    values = key.split(KEY_SEPARATOR, len(partition_cols) - 1)
    if len(values) != len(partition_cols):
        raise ValueError(
            f"The key {key!r} needs a value for each of {list(partition_cols)}."
        )

    def escape(text: str) -> str:
        return _PATH_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)

    return "/".join(
        [
            base_path,
            *[
                f"{escape(name)}={escape(value)}"
                for name, value in zip(partition_cols, values)
            ],
        ]
    )


def _partition_exists(spark: SparkSession, path: str, schema: StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True
