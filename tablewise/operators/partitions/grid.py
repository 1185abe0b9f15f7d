"""Conversion between partition keys and positions without enumerating any asset's partitions.

A position is a zero-based ``window_no`` and ``static_no``, with 0 for any dimension the asset does not have. Windows
are computed once per distinct calendar.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    get,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from tablewise.functions.times import epoch_micros
from tablewise.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    measured_checkpoint,
    never_broadcast,
    union_all,
)
from tablewise.operators.layout import spread_out
from tablewise.operators.partitions.asset_calendars import (
    CALENDAR_EXPR,
    window_keys,
    with_ticks,
)
from tablewise.operators.partitions.spine import (
    build_partition_key,
    split_partition_key,
)

# Upper bound on a window's size as an exploded row (including its calendar) relative to its size as array elements.
_ROW_EXPANSION_FACTOR = 6
# Time is bucketed into slots that hold at most one tick. ``guide`` stores the cumulative tick count at each slot start.
_SLOT_LENGTH = "array_min(transform(ticks, (tick, at) -> get(ticks, at + 1) - tick)) AS slot_length"
_SLOTS_BEFORE = "(({} - ticks[0] + slot_length - 1) div slot_length)".format
_SLOT_INDEX = f"""flatten(transform(ticks, (tick, at) ->
    array_repeat(at + 1, coalesce(int({_SLOTS_BEFORE("get(ticks, at + 1)")} - {_SLOTS_BEFORE("tick")}), 1))
)) AS guide"""


class PartitionGrid:
    """A lookup of asset ``calendars``, with ``ticks`` in microseconds, ``first_tick``, ``n_windows`` and ``time_keys``.

    ``margins`` gives, per ``calendar``, the ``margin`` by which its ticks must extend beyond the existing windows.
    The arrays are large, so avoid lambda expressions on DataFrames joined to them: Spark would copy the arrays into
    every row.
    """

    def __init__(self, assets: DataFrame, as_of: datetime, margins: DataFrame) -> None:
        partition_defs = assets.selectExpr(
            "asset_key",
            f"{CALENDAR_EXPR} AS calendar",
            "array_distinct(static_keys) AS static_keys",
        )
        partition_defs = measured_checkpoint(partition_defs)
        max_margins = (
            union_all([partition_defs, margins])
            .groupBy("calendar")
            .agg(zeroifnull(F.max("margin")).alias("margin"))
        )
        calendar_ticks = with_ticks(
            spread_out(max_margins, ["calendar"]), "calendar", as_of, col("margin")
        )
        time_keys = window_keys("calendar").alias("time_keys")
        tick_micros = transform("ticks", lambda tick: epoch_micros(tick)).alias("ticks")
        with_keys = calendar_ticks.select(
            "calendar", tick_micros, "first_tick", "n_windows", time_keys
        )
        calendars = measured_checkpoint(
            with_keys.selectExpr("*", _SLOT_LENGTH).selectExpr("*", _SLOT_INDEX)
        )
        windows = calendars.selectExpr(
            "calendar AS _calendar", "posexplode(time_keys) AS (_window_no, _time_key)"
        )
        self._windows = (
            broadcast(windows)
            if fits_broadcast(calendars, _ROW_EXPANSION_FACTOR)
            else never_broadcast(windows)
        )
        self._shapes = broadcast_if_small(partition_defs)
        self.calendars = broadcast_if_small(calendars)

    def locate(
        self,
        df: DataFrame,
        asset_col: str,
        key_col: str,
        output_col: str,
        *,
        any_key_if_whole: bool = False,
    ) -> DataFrame:
        """Return the rows of declared assets with each key's position as a struct, or null if no partition matches.

        An unpartitioned asset matches no key, unless ``any_key_if_whole`` maps every key to its single partition.
        """
        has_time = col("_calendar.grain").isNotNull()
        has_static = col("_static_keys").isNotNull()
        time_part, static_part = split_partition_key(col(key_col))
        static_position = array_position(
            "_static_keys", when(has_time, static_part).otherwise(col(key_col))
        )
        window_no = when(has_time, col("_window_no")).otherwise(0)
        static_no = when(has_static, static_position - 1).otherwise(0).cast("int")
        exists = (
            (window_no >= 0)
            & (static_no >= 0)
            & (has_time | has_static | lit(any_key_if_whole))
        )
        position = when(
            exists, struct(window_no.alias("window_no"), static_no.alias("static_no"))
        )
        return (
            df.join(
                self._shapes.toDF(asset_col, "_calendar", "_static_keys"), asset_col
            )
            .withColumn(
                "_time_key", when(has_static, time_part).otherwise(col(key_col))
            )
            .join(self._windows, ["_calendar", "_time_key"], "left")
            .select(*df.columns, position.alias(output_col))
        )

    def with_dimensions(self, df: DataFrame) -> DataFrame:
        """Add the ``time_keys`` and ``static_keys`` of each row's ``asset_key``, as required by ``key_at``."""
        joined = df.join(self._shapes, "asset_key").join(self.calendars, "calendar")
        return joined.select(*df.columns, "time_keys", "static_keys")


def window_number_at(micros: str) -> str:
    """Return SQL for the index of the window containing a timestamp, which may be outside the existing windows.

    Requires the columns of ``calendars``.
    """
    tick_count = (
        f"guide[int(least(({micros} - ticks[0]) div slot_length, size(guide) - 1))]"
    )
    return f"IF({micros} < ticks[0], 0, {tick_count} + IF(get(ticks, {tick_count}) <= {micros}, 1, 0)) - 1 - first_tick"


def key_at(window_no: Column, static_no: Column) -> Column:
    """Return the partition key at a position. Requires the columns added by ``with_dimensions``."""
    return build_partition_key(
        get("time_keys", window_no.cast("int")),
        get("static_keys", static_no.cast("int")),
    )
