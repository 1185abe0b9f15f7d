"""Joins on an equality key and an inequality condition.

Both sides are unioned, sorted within each join key and matched using running aggregates. This avoids generating row
pairs only to filter them out, and spreads a hot key across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    explode,
    lit,
    sequence,
    struct,
)

from tablewise.functions.columns import named, row_hash
from tablewise.operators.joins import fits_broadcast, never_broadcast, union_all
from tablewise.operators.running import (
    PREVIOUS_ROW,
    RunningAggregate,
    running_count,
    running_max,
    running_min,
    with_running_aggregates,
)
from tablewise.session import checkpoint

# Index cell widths, as powers of two. Any interval of 64-bit integers fits in two of the widest cells.
_CELL_BITS = [*range(5, 63, 5), 63]


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_seq: str,
    right_seq: str,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the right row with the same key and the greatest ``right_seq`` <= ``left_seq``.

    With ``strict``, ``right_seq`` must be less than ``left_seq``. Left rows with no match, or with a null key or
    sequence value, get nulls in the right columns.
    """
    merged = _union_with_running_aggregates(
        left, right, on, left_seq, right_seq, strict, _match=running_max("_right")
    )
    return merged.filter("_left IS NOT NULL").select(*on, "_left.*", "_match.*")


class AsOfIndex:
    """An index over rows with a unique integer ``seq``, sorted once so that repeated as-of lookups are equi-joins.

    A row is valid from its ``seq`` until the next ``seq`` for the same key. That interval is indexed in the finest
    grid where it overlaps at most two cells. Each cell therefore holds at most about thirty intervals, regardless of
    key skew or the distribution of ``seq``, and a lookup probes one cell per grid.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], seq: str) -> None:
        self._on, self._seq = [*on, "_bits", "_cell"], seq
        intervals = with_running_aggregates(
            rows, on, [bitwise_not(seq)], _next=running_min(seq, PREVIOUS_ROW)
        )
        when_clauses = " ".join(
            f"WHEN shiftright(_last, {bits}) - shiftright({seq}, {bits}) <= 1 THEN {bits}"
            for bits in _CELL_BITS
        )
        closed_intervals = intervals.selectExpr(
            *rows.columns, f"coalesce(_next - 1, {2**63 - 1}) AS _last"
        )
        with_cell_bits = closed_intervals.selectExpr(
            "*", f"CASE {when_clauses} END AS _bits"
        )
        cells = f"explode(sequence(shiftright({seq}, _bits), shiftright(_last, _bits))) AS _cell"
        self._spans = checkpoint(with_cell_bits.selectExpr("*", cells))

    def look_up(self, requests: DataFrame, max_seq: str) -> DataFrame:
        """Inner join each request to the row with the same key and the greatest ``seq`` <= ``max_seq``."""
        probes = requests.select("*", explode(lit(_CELL_BITS)).alias("_bits"))
        probes = probes.selectExpr("*", f"shiftright({max_seq}, _bits) AS _cell")
        probes = (
            broadcast(probes)
            if fits_broadcast(requests, 2 * len(_CELL_BITS))
            else never_broadcast(probes)
        )
        matched = self._spans.join(probes, self._on).filter(
            col(max_seq).between(col(self._seq), col("_last"))
        )
        return matched.drop("_bits", "_cell", "_last")


def join_earlier(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_seq: str, right_seq: str
) -> DataFrame:
    """Join each left row to every right row with the same key and ``right_seq`` < ``left_seq``.

    Right rows are numbered in sequence order. A left row preceded by n right rows joins to row numbers 1 through n.
    """
    right_count = running_count(col("_right").isNotNull())
    merged = checkpoint(
        _union_with_running_aggregates(
            left, right, on, left_seq, right_seq, strict=True, _number=right_count
        )
    )
    numbered_right = merged.filter("_right IS NOT NULL").select(
        *on, "_number", "_right"
    )
    exploded_left = merged.filter("_left IS NOT NULL AND _number > 0").select(
        *on, "_left", explode(sequence(lit(1), "_number")).alias("_number")
    )
    return (
        never_broadcast(exploded_left)
        .join(numbered_right, [*on, "_number"])
        .select(*on, "_left.*", "_right.*")
    )


def _union_with_running_aggregates(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_seq: str,
    right_seq: str,
    strict: bool,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Union both sides as ``_left`` and ``_right`` structs, and add running aggregates per key in sequence order."""

    def pack_rows(df: DataFrame, seq: str, struct_name: str) -> DataFrame:
        value_columns = [
            named(column) for column in df.columns if column != seq and column not in on
        ]
        return df.select(
            *on,
            col(seq).alias("_seq"),
            row_hash(df).alias("_tie"),
            struct(seq, *value_columns).alias(struct_name),
        )

    sides = [
        pack_rows(left, left_seq, "_left"),
        pack_rows(right.dropna(subset=[*on, right_seq]), right_seq, "_right"),
    ]
    side_tiebreaker = col("_right" if strict else "_left").isNotNull()
    # The row hash lets many left rows with the same sequence value be split across tasks.
    order_by = ["_seq", side_tiebreaker, "_tie"]
    return with_running_aggregates(
        checkpoint(union_all(sides)), on, order_by, **aggregates
    )
