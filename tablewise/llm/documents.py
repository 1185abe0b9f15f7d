"""Shared helpers for corpus operators: document selection, word tokenization and array expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    get,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from tablewise.functions.columns import ColumnOrName, row_hash
from tablewise.operators.joins import fits_broadcast, never_broadcast
from tablewise.session import target_parallelism, checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5

_MIN_TASK_BYTES = 1 << 19
_TARGET_TASK_BYTES = 1 << 22


def extract_words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern`` from the text. The default pattern splits on ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_text_columns(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid name collisions with an operator's columns."""
    return _repartition_small_input(
        docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
        )
    )


def _repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition the input only if it consists of a few small files, which Spark would read with one task each."""
    num_files = len(df.inputFiles())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        if 0 < num_files < num_cores
        else 0
    )
    num_partitions = min(size_bytes // _MIN_TASK_BYTES, num_cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > num_files and size_bytes < num_cores * _TARGET_TASK_BYTES
        else df
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any ``doc_id``, including null, occurs more than once."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest by id, keeping the row whose text sorts last.

    The duplicate check reads only the ids, so the text is not shuffled when they are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if not has_duplicate_ids(docs):
        return docs
    selected_row = max_by(struct("*"), struct("text", row_hash(docs)))
    return docs.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")


def repartition_and_sort_by_id(corpus: DataFrame) -> DataFrame:
    """Repartition and sort by ``doc_id``. All uses within a query reuse this shuffle and see the same row order.

    Joins on the id then avoid reshuffling the text, and a retried task sees the same batches.
    """
    return never_broadcast(corpus.repartition("doc_id").sortWithinPartitions("doc_id"))


def checkpoint_side_table(df: DataFrame) -> DataFrame:
    """Coalesce a narrow DataFrame to the target parallelism and checkpoint it for reuse."""
    return checkpoint(df.coalesce(target_parallelism(df.sparkSession)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a join input if its measured size is small enough; otherwise prevent it from being broadcast."""
    return broadcast(df) if fits_broadcast(df) else never_broadcast(df)


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, leaving the remaining rows unchanged."""
    excluded_ids = broadcast_if_small(
        checkpoint_side_table(excluded.select(col("doc_id").alias("unwanted_id")))
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted_id"], "left_anti"
    )


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def in_fold(fold: int) -> Column:
    """Return whether a document is in ``fold``, one of five folds assigned by hashing only ``doc_id``."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == fold, lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Spark would otherwise re-evaluate it per lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def inclusive_range(first: Column | int, last: Column) -> Column:
    """Return the integers from ``first`` through ``last``. Unlike ``sequence``, this is empty if ``last < first``."""
    return when(last >= first, sequence(lit(first), last)).otherwise(
        array().cast("array<int>")
    )


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce the sliding window of ``width`` values starting at each array position, in O(log width) passes.

    ``combine`` receives the results for two windows that may overlap. Near the end of the array the second is null.
    """

    def widen_windows(partial_results: Column, step: int) -> Column:
        return let(
            partial_results,
            lambda results: transform(
                results, lambda left, i: combine(left, get(results, i + step))
            ),
        )

    current_width = 1
    while current_width < width:
        values = widen_windows(values, min(current_width, width - current_width))
        current_width = 2 * current_width
    return values
