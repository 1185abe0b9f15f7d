"""Partition reports that are updated incrementally from the event log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewise.functions.times import from_zoned, to_zoned
from tablewise.operators.history.status import (
    merge_activity,
    partition_activity,
    with_status,
)
from tablewise.operators.joins import never_broadcast
from tablewise.operators.partitions.calendars import Calendar
from tablewise.operators.partitions.spine import PARTITION, PARTITIONED, partitions
from tablewise.session import overridden
from tablewise.streaming.io import Destination, as_interval


def track_partition_status(
    event_log: DataFrame, assets: DataFrame, destination: Destination
) -> StreamingQuery:
    """Track the latest planned and completed write per asset and partition key, using only each batch's events.

    Keys are retained even if their partition does not exist yet, since it may exist once its time window ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        destination.merge(
            partition_activity(batch_df, assets), batch_id, merge_activity
        )

    return destination.for_each_batch(event_log, process_batch)


def get_existing_partition_statuses(
    stored: DataFrame, runs: DataFrame, assets: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the status of each partition that exists at ``as_of``, excluding missing partitions.

    ``stored`` is the table written by ``track_partition_status``. Runs are joined at read time, so a run that fails
    after its last event is still reflected.
    """
    existing_partitions = never_broadcast(partitions(assets.filter(PARTITIONED), as_of))
    statuses = with_status(merge_activity(stored), runs).filter("status IS NOT NULL")
    return statuses.join(existing_partitions, PARTITION, "left_semi").select(
        *PARTITION, "status"
    )


def emit_closed_partitions(
    stream: DataFrame,
    timestamp_col: str,
    calendar: Calendar,
    delay: timedelta,
    destination: Destination,
    **agg_exprs: Column
) -> StreamingQuery:
    """Append each window's aggregates once, when the watermark (latest event time minus ``delay``) reaches its end.

    Rows that arrive later may be dropped. The calendar must have fixed-length windows.
    """
    cadence = calendar.require_even_ticks()
    offset = (cadence.origin - datetime(1970, 1, 1)) % cadence.length
    window = F.window(
        "_event_time", as_interval(cadence.length), startTime=as_interval(offset)
    )
    watermarked_df = stream.withColumn(
        "_event_time", to_zoned(timestamp_col)
    ).withWatermark("_event_time", as_interval(delay))
    aggregated_df = watermarked_df.groupBy(window).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    output_df = aggregated_df.select(
        calendar.key_of(from_zoned("window.start")).alias("partition_key"), *agg_exprs
    )
    # Few windows are open at once and tasks pre-aggregate, so more state stores would only add commit overhead.
    with overridden(
        stream.sparkSession,
        {"spark.sql.shuffle.partitions": str(delay // cadence.length + 2)},
    ):
        return destination.append(output_df)
