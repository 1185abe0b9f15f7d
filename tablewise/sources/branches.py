"""Development branches of partitioned tables. A branch overlays its parent table without modifying it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by

from tablewise.operators.history.events import written_branch
from tablewise.operators.joins import enrich_join
from tablewise.session import checkpoint
from tablewise.sources.slices import Dimension, read_slice
from tablewise.sources.tables import append_table, read_table, table_exists, upsert_rows


@dataclass(frozen=True)
class Branch:
    """A named branch backed by its own table. The branch and parent tables both have a ``partition_key`` column.

    ``partition_by`` lists the physical partition columns of both tables, such as the day of an hourly key. Each must be
    derivable from the key, so that writes touch only the affected partitions and reads scan only the requested ones.
    """

    name: str
    table: str
    parent_table: str
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame) -> None:
        """Write ``df`` to the branch, replacing any existing rows with the same partition keys."""
        if table_exists(df.sparkSession, self.table):
            upsert_rows(df, self.table, sorted({"partition_key", *self.partition_by}))
        else:
            append_table(df, self.table, self.partition_by)

    def read(
        self, materializations: DataFrame, dimensions: Sequence[Dimension] = ()
    ) -> DataFrame:
        """Read each partition from the branch if it was last materialized there, otherwise from the parent.

        ``dimensions`` filter both tables to a slice. The added ``read_from`` column is the branch name or ``parent``.
        """
        spark = materializations.sparkSession
        latest_writes = materializations.groupBy("partition_key").agg(
            max_by("body", "id").alias("body")
        )
        branch_keys = checkpoint(
            latest_writes.filter(written_branch() == self.name).select("partition_key")
        )

        def read_partitions(table: str, how: str, source_label: str) -> DataFrame:
            df = enrich_join(
                read_slice(read_table(spark, table), dimensions),
                branch_keys,
                ["partition_key"],
                how,
            )
            return df.withColumn("read_from", lit(source_label))

        parent_df = read_partitions(self.parent_table, "left_anti", "parent")
        if not table_exists(spark, self.table):
            return parent_df
        return parent_df.unionByName(
            read_partitions(self.table, "left_semi", self.name)
        )
