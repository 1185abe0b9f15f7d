"""Select the latest, maximum or top-N rows of a table or its groups. Each task reduces its rows before a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
)

from tablewise.functions.columns import ColumnOrName, literal
from tablewise.operators.joins import enrich_join, join_groups
from tablewise.session import checkpoint


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by the ``order`` columns (nulls sort lowest), with any extra ``aggregates``."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    grouped_df = df.groupBy(*keys).agg(
        latest, *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return grouped_df.select(*keys, "_latest.*", *aggregates)


def rows_at_group_max(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Return every row whose ``measure`` equals its group's maximum, including ties and duplicates."""
    join_key = struct(*by, measure).alias("_peak")
    max_df = (
        df.groupBy(*by)
        .agg(F.max(measure).alias(measure))
        .filter(col(measure).isNotNull())
        .select(join_key)
    )
    return enrich_join(
        df.select("*", join_key), checkpoint(max_df), ["_peak"], "left_semi"
    ).drop("_peak")


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order``. Each task keeps only its local top ``k``."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based row number in ``place``.

    Spark pushes the window group limit below the shuffle, so even a skewed group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_with_ties(
    df: DataFrame, by: Sequence[str], measure: str, n: int
) -> DataFrame:
    """Return each group's rows with a rank of at most ``n`` by descending ``measure``. Ties share their ``place``.

    Only distinct values are ranked, so this scales to any number of tied rows.
    """
    counts_df = df.groupBy(*by, measure).agg(count("*").alias("_rows"))
    top_values = top_n_per_group(counts_df, by, [desc(measure)], n)
    rank = (
        F.sum("_rows").over(Window.partitionBy(*by).orderBy(desc(measure)))
        - col("_rows")
        + 1
    )
    ranked_df = top_values.withColumn("place", rank).filter(col("place") <= n)
    return join_groups(
        df, ranked_df.select(*by, measure, col("place").cast("int")), [*by, measure]
    )


@dataclass(frozen=True)
class Page:
    """A page of rows with a one-based ``place``, the cursor for the next page, and whether this page is full."""

    rows: DataFrame
    cursor: Any
    has_more: bool


def keyset_page(
    df: DataFrame,
    key: str,
    page_size: int,
    cursor: Any = None,
    offset: int = 0,
    ascending: bool = True,
) -> Page:
    """Return up to ``page_size`` rows sorted by a unique key, skipping ``offset`` rows after an exclusive cursor.

    The cursor is applied as a filter on the scan. An empty page returns the input cursor unchanged.
    """
    key_col = col(key)
    if cursor is not None:
        df = df.filter(
            key_col > literal(cursor) if ascending else key_col < literal(cursor)
        )
    limited_df = (
        df.orderBy(key_col.asc() if ascending else key_col.desc())
        .offset(offset)
        .limit(page_size)
    )
    row_struct = struct(key, *[name for name in df.columns if name != key])
    page_df = checkpoint(
        limited_df.agg(sort_array(collect_list(row_struct), ascending).alias("_rows"))
    )
    n_rows, last_key = page_df.select(
        size("_rows"), try_element_at("_rows", lit(-1))[key]
    ).first()
    rows = page_df.select(posexplode("_rows")).select(
        (col("pos") + 1).alias("place"), "col.*"
    )
    return Page(rows, last_key if n_rows else cursor, has_more=n_rows == page_size)
