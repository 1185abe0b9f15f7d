"""Clustered tables that support key lookups without a full table scan.

Spark and Parquet skip data at three levels. Bucket pruning opens only the files in a key's bucket. Bloom filters then
skip row groups that lack the key. The remaining row groups are sorted, so the page index selects a few small pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tablewise.functions.columns import literal
from tablewise.operators.joins import broadcast_if_small, measured_checkpoint

# Each key costs one page read in every row group that contains any of the keys. Above this, a plain join is as fast.
MAX_PUSHED_KEYS = 500

_ROW_GROUP_BYTES = 32 << 20
_PAGE_ROWS = 128


@dataclass(frozen=True)
class Clustering:
    """A table layout that hashes rows by ``key`` into ``buckets`` and sorts each file by ``key`` and ``then_by``.

    Tables with the same key and bucket count also join without a shuffle. Choose a bucket count that keeps each bucket
    of a table partition within a few gigabytes.
    """

    key: str
    buckets: int = 8
    then_by: Sequence[str] = ()

    def file_options(self) -> dict[str, Any]:
        """Return the Parquet writer options.

        Dictionary encoding is disabled for the key because Parquet omits Bloom filters for dictionary-encoded columns.
        """
        return {
            f"parquet.enable.dictionary#{self.key}": "false",
            f"parquet.bloom.filter.enabled#{self.key}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.block.size": _ROW_GROUP_BYTES,
            "parquet.page.row.count.limit": _PAGE_ROWS,
        }


def equals_any(key: str, values: Sequence[Any]) -> Column:
    """Build the equivalent of ``isin`` as an OR of equality predicates.

    With an IN list, Parquet skips only the pages outside the list's overall min/max range.
    """
    if len(values) < 2:
        return col(key) == literal(values[0]) if values else lit(False)
    return equals_any(key, values[: len(values) // 2]) | equals_any(
        key, values[len(values) // 2 :]
    )


def look_up(requests: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Inner join ``requests`` with a table clustered by ``key``, pushing small key sets down as a scan filter."""
    requests = measured_checkpoint(requests)
    keys = [
        row[0]
        for row in requests.select(key).dropna().distinct().take(MAX_PUSHED_KEYS + 1)
    ]
    filtered_df = (
        stored.filter(equals_any(key, keys)) if len(keys) <= MAX_PUSHED_KEYS else stored
    )
    return filtered_df.join(broadcast_if_small(requests), key)
