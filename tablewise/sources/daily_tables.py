"""Tables partitioned by day, with a durable ledger of materialized partitions."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    current_timestamp,
    explode,
    lit,
    sha2,
    struct,
    xxhash64,
)

from tablewise.operators.quality.contracts import TableContract
from tablewise.session import checkpoint
from tablewise.sources.slices import KeyDimension, overwrite_slice, read_slice
from tablewise.sources.tables import append_table, read_table, table_exists


def days_between(first: date, last: date) -> list[date]:
    """Return the dates from ``first`` to ``last``, inclusive."""
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by ``partition_key`` (``yyyy-MM-dd``), whose rows must satisfy a contract."""

    spark: SparkSession
    name: str
    contract: TableContract
    code_version: str = "1"

    @property
    def ledger(self) -> str:
        """Name of the table that logs ``row_count``, ``data_version`` and ``written_at`` for each partition write."""
        return f"{self.name}_materializations"

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or the whole table by default."""
        dimensions = [] if days is None else [_day_partition_keys(days)]
        return read_slice(
            read_table(self.spark, self.name),
            dimensions,
            [column.name for column in self.contract.columns],
        )

    def publish(self, df: DataFrame, days: Collection[date]) -> None:
        """Validate ``df``, overwrite the partitions for ``days`` with it, then record them in the ledger.

        Contract violations raise before anything is written. A partition that is written but not yet in the ledger
        counts as unfinished, and publishing it again overwrites it.
        """
        df = checkpoint(df)
        dimension = _day_partition_keys(days)
        self.contract.enforce(df)
        overwrite_slice(df, self.name, [dimension], partition_by=["partition_key"])
        append_table(self._records(df, dimension.keys), self.ledger)

    def first_unfinished(self, day: date) -> date:
        """Return the earliest date on or after ``day`` that is missing from the ledger."""
        completed_keys = set()
        if table_exists(self.spark, self.ledger):
            recorded_days = (
                read_table(self.spark, self.ledger).select("partition_key").distinct()
            )
            completed_keys = {row.partition_key for row in recorded_days.collect()}
        while day.isoformat() in completed_keys:
            day += timedelta(1)
        return day

    def _records(self, df: DataFrame, keys: Collection[str]) -> DataFrame:
        """Build one ledger entry per partition.

        ``data_version`` hashes the code version with the sum of the row hashes, so it is independent of row order.
        """
        row_hashes = df.select(
            "partition_key",
            xxhash64(struct("*").cast("string")).cast("decimal(20)").alias("hash"),
        )
        all_days = self.spark.range(0, 1, numPartitions=1).select(
            explode(lit(list(keys))).alias("partition_key")
        )
        checksum = coalesce(F.sum("hash"), lit(0)).cast("string")
        return (
            row_hashes.unionByName(all_days, allowMissingColumns=True)
            .groupBy("partition_key")
            .agg(
                count("hash").alias("row_count"),
                sha2(concat_ws(":", lit(self.code_version), checksum), 256).alias(
                    "data_version"
                ),
                current_timestamp().alias("written_at"),
            )
        )


def _day_partition_keys(days: Collection[date]) -> KeyDimension:
    return KeyDimension("partition_key", [day.isoformat() for day in days])
