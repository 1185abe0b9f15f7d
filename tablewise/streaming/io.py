"""Streaming sources and sinks."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablewise.session import unique_name
from tablewise.sources.files import get_reader_options
from tablewise.sources.paths import StoragePath
from tablewise.sources.tables import (
    create_table,
    drop_partition,
    overwrite_partitions,
    quoted,
    read_table,
    set_properties,
    table_exists,
    table_properties,
)

# By default, Spark ignores new files modified more than a week before the latest file.
_MAX_FILE_AGE = "36500d"
_OWNER_PROPERTY = "tablewise.stream"


def read_new_files(
    spark: SparkSession,
    path: str,
    kind: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    **options: Any,
) -> DataFrame:
    """Stream the files added to a directory, oldest first, regardless of their age.

    ``kind`` and ``options`` are the same as for ``read_files``, but a delimited file's header must follow the schema's
    column order. The stream tracks every file name; use Spark's ``cleanSource`` and ``sourceArchiveDir`` options to
    archive processed files.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    options = {
        "latestFirst": False,
        "maxFileAge": _MAX_FILE_AGE,
        **rate_limit,
        **options,
    }
    return spark.readStream.load(
        path, schema=schema, **get_reader_options(kind, **options)
    )


def as_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


@dataclass(frozen=True)
class Destination:
    """A streaming sink, defined by a target ``table`` and a checkpoint directory, ``progress``.

    With a trigger ``interval`` such as ``"30 seconds"``, the query keeps running; otherwise it processes the available
    data and stops. Tables partitioned by batch are compacted every ``compact_after`` batches. That value must not
    change after the first run.

    The checkpoint directory and the table store the same stream ID. A stream that has lost its checkpoint is rejected,
    because its batch IDs would restart at 0, causing it to overwrite existing batches or skip new ones.
    """

    table: str
    progress: str
    interval: str | None = None
    compact_after: int = 8

    def __post_init__(self) -> None:
        if self.compact_after < 2:
            raise ValueError("It takes at least two batches to compact.")

    def append(self, stream: DataFrame) -> StreamingQuery:
        """Append each row exactly once. The file sink's metadata log hides files from uncommitted batches."""
        create_table(
            stream.sparkSession,
            self.table,
            stream.schema,
            properties=self._claim(stream.sparkSession),
        )
        return self._writer(stream).toTable(
            quoted(self.table), format="parquet", outputMode="append"
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query in the given output ``mode``. The last batch may be replayed on restart."""
        self._claim(stream.sparkSession)
        return self._writer(stream).outputMode(mode).foreachBatch(process_batch).start()

    def store_batch(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the batch's ``batch_no`` partition, so that replaying a batch is idempotent."""
        spark = df.sparkSession
        batch_df = df.withColumn("batch_no", lit(batch_id).cast("bigint"))
        create_table(
            spark,
            self.table,
            batch_df.schema,
            ["batch_no"],
            properties=self._claim(spark),
        )
        if batch_id < self._last_batch(spark):
            raise ValueError(
                f"{self.table} has later batches than the progress in {self.progress}."
            )
        overwrite_partitions(batch_df, self.table)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch exactly once, using the same tiered compaction as ``merge`` to limit the partition count.

        Partitions are committed atomically, so a replayed batch is not rewritten if its partition exists. It must still
        be evaluated to update the stream's state.
        """
        spark = df.sparkSession
        compacted_ids = self._taken_in_by(batch_id)
        if batch_id == self._last_batch(spark):
            df.write.format("noop").mode("append").save()
        else:
            self.store_batch(self._with_batches(df, compacted_ids), batch_id)
        for compacted_id in compacted_ids:
            drop_partition(spark, self.table, {"batch_no": compacted_id})

    def added_rows(self, spark: SparkSession) -> DataFrame:
        """Return all rows appended by ``add``, excluding duplicates left by an interrupted compaction."""
        is_compacted = col("batch_no").isin(self._taken_in_by(self._last_batch(spark)))
        return read_table(spark, self.table).filter(~is_compacted).drop("batch_no")

    def merge(
        self,
        updates: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert with merge-on-read: store a batch's updates as a delta, and let readers apply ``combine`` to all deltas.

        ``combine`` reduces rows to one per key and must be insensitive to row order and duplicates. Most batches do not
        read or rewrite existing data. With n = ``compact_after``, every n-th batch compacts the last n batches, every
        n^2-th the last n^2, and so on, so the delta count and write amplification grow logarithmically with the number
        of batches.

        Compacted deltas are dropped by the next batch, once the batch that compacted them can no longer be replayed.
        """
        spark = updates.sparkSession
        for compacted_id in self._taken_in_by(batch_id - 1):
            drop_partition(spark, self.table, {"batch_no": compacted_id})
        if ids_to_compact := self._taken_in_by(batch_id):
            updates = combine(self._with_batches(updates, ids_to_compact))
        self.store_batch(updates, batch_id)

    def _claim(self, spark: SparkSession) -> dict[str, str]:
        """Claim the table for this stream and return the ownership property. Raise if another stream owns it."""
        id_file = StoragePath(spark, f"{self.progress}/stream_id")
        if not id_file.exists():
            id_file.create_text(unique_name("stream"))
        properties = {_OWNER_PROPERTY: id_file.read_text()}
        if table_exists(spark, self.table):
            owner = table_properties(spark, self.table).get(_OWNER_PROPERTY)
            if owner is None:
                set_properties(spark, self.table, properties)
            elif owner != properties[_OWNER_PROPERTY]:
                raise ValueError(
                    f"{self.table} was written by a stream whose progress is not in {self.progress}."
                )
        return properties

    def _last_batch(self, spark: SparkSession) -> int:
        partitions = (
            spark.sql(f"SHOW PARTITIONS {quoted(self.table)}").collect()
            if table_exists(spark, self.table)
            else []
        )
        return max(
            (int(name.removeprefix("batch_no=")) for (name,) in partitions), default=-1
        )

    def _with_batches(self, df: DataFrame, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return df
        existing_df = read_table(df.sparkSession, self.table).filter(
            col("batch_no").isin(batch_ids)
        )
        return df.unionByName(existing_df.drop("batch_no"))

    def _taken_in_by(self, batch_id: int) -> list[int]:
        compacted_ids, stride = [], 1
        while batch_id > 0 and (batch_id + 1) % (stride * self.compact_after) == 0:
            compacted_ids += [
                batch_id - stride * offset for offset in range(1, self.compact_after)
            ]
            stride *= self.compact_after
        return compacted_ids

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.progress).trigger(
            **trigger
        )
