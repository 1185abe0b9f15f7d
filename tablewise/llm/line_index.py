"""A document frequency index of all distinct lines in a corpus, using about six bytes per line.

Line hashes are partitioned into shards of bounded size. Within a shard, a minimal perfect hash maps each line hash to a
slot in two arrays: fingerprints, which reject lines that are not in the corpus, and counts. Neither the lines nor their
full hashes are stored.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tablewise.llm.arrays import (
    flatten_lists,
    parent_indices,
    run_offsets,
    split_batches,
    segment_sums,
)
from tablewise.llm.documents import deduplicate_by_id, select_text_columns
from tablewise.llm.perfect_hash import PerfectHash
from tablewise.session import target_parallelism, interim_tables

MIN_LINE_CHARACTERS = 10
LINES_PER_SHARD = 1 << 19
SHARD_ARRAYS = ("words", "levels", "fingerprints", "counts", "holders")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_COUNT_BATCH_BYTES = 8 << 20


class HashedLines(NamedTuple):
    """Flattened ``lines``, their per-text offsets (``bounds``), and hash ``keys`` for the ``long_enough`` indices."""

    lines: pa.Array
    bounds: np.ndarray
    long_enough: np.ndarray
    keys: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of each key's source text."""
        return parent_indices(self.bounds)[self.long_enough]


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on line feeds into a ragged array. An empty text is one empty line."""
    return flatten_lists(pc.split_pattern(texts, "\n"))


def hash_lines(texts: pa.Array, min_characters: int) -> HashedLines:
    """Compute a 128-bit key for each trimmed, ASCII-lowercased line with at least ``min_characters`` characters."""
    lines, offsets = split_lines(texts)
    trimmed = pc.ascii_trim(lines, _WHITE_SPACE)
    eligible_indices = np.flatnonzero(
        pc.utf8_length(trimmed).to_numpy() >= min_characters
    )
    normalized = (
        pc.ascii_lower(trimmed.take(eligible_indices))
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    keys = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, normalized)), "<u8"
    ).reshape(-1, 2)
    return HashedLines(lines, offsets, eligible_indices, keys)


def keys_to_columns(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Split keys into the signed 64-bit columns ``high`` and ``low``."""
    return dict(zip(("high", "low"), keys.view(np.int64).T))


def keys_from_columns(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Rebuild keys from the columns produced by ``keys_to_columns``."""
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each key."""
    return keys_to_columns(keys)["high"] % n_shards


class Shard:
    """One index row, deserialized for lookups. The minimum document id is stored only for lines in multiple documents."""

    def __init__(self, arrays: Mapping[str, bytes]) -> None:
        self._function = PerfectHash(
            np.frombuffer(arrays["words"], "<u8"),
            np.frombuffer(arrays["levels"], "<i8"),
        )
        self._fingerprints = np.frombuffer(arrays["fingerprints"], "<u4")
        self._counts = np.frombuffer(
            arrays["counts"], f"<u{len(arrays['counts']) // len(self._fingerprints)}"
        )
        self._holders, self._shared_slots = np.frombuffer(
            arrays["holders"], "<i8"
        ), np.flatnonzero(self._counts > 1)

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's document frequency and, if it occurs in multiple documents, their minimum id."""
        slots = self._function.slots(keys)
        min_doc_ids = np.zeros(len(keys), np.int64)
        is_known = (slots >= 0) & (self._fingerprints[slots] == _fingerprints(keys))
        counts = np.where(is_known, self._counts[slots], 0).astype(np.int64)
        min_doc_ids[counts > 1] = self._holders[
            np.searchsorted(self._shared_slots, slots[counts > 1])
        ]
        return counts, min_doc_ids


@dataclass(frozen=True)
class LineIndex:
    """A sharded line index. ``shards`` has one row of ``SHARD_ARRAYS`` per non-empty ``shard`` below ``n_shards``."""

    shards: DataFrame
    n_shards: int
    min_characters: int


def write_line_index(
    docs: DataFrame,
    path: str,
    min_characters: int = MIN_LINE_CHARACTERS,
    lines_per_shard: int = LINES_PER_SHARD,
) -> LineIndex:
    """Index the lines of all documents after ``deduplicate_by_id``, write it to a new directory, and read it back.

    Lookups have no false negatives and a false positive rate of 1 in 2**32. Counts are pre-aggregated map-side, so a
    line that occurs in every document is shuffled only once per task.
    """
    spark = docs.sparkSession
    count_lines = partial(_count_lines, min_characters)
    partial_counts = select_text_columns(deduplicate_by_id(docs)).mapInArrow(
        count_lines, "high long, low long, count long, holder long"
    )
    with interim_tables(spark, "lines") as store:
        aggs = F.sum("count").alias("count"), F.min("holder").alias("holder")
        lines = store(partial_counts.groupBy("high", "low").agg(*aggs))
        n_shards = max(lines.count() // lines_per_shard + 1, target_parallelism(spark))
        schema = ", ".join(["shard long", *(f"{name} binary" for name in SHARD_ARRAYS)])
        sharded_lines = lines.withColumn("shard", pmod("high", lit(n_shards)))
        shards = sharded_lines.groupBy("shard").applyInArrow(_build_shard_row, schema)
        shards.withMetadata(
            "shard", {"n_shards": n_shards, "min_characters": min_characters}
        ).write.parquet(path)
    return read_line_index(spark, path)


def read_line_index(spark: SparkSession, path: str) -> LineIndex:
    """Read a stored index, taking its parameters from the ``shard`` column's metadata."""
    shards = spark.read.parquet(path)
    return LineIndex(shards, **shards.schema["shard"].metadata)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys[:, 1].astype("<u4")


def _count_lines(
    min_characters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        hashed = hash_lines(batch["text"], min_characters)
        doc_ids = batch["doc_id"].to_numpy()[hashed.text_numbers()]
        order = np.lexsort([doc_ids, *hashed.keys.T])
        keys, doc_ids = hashed.keys[order], doc_ids[order]
        key_offsets = run_offsets(*keys.T)
        is_first_in_doc = np.zeros(len(keys), bool)
        is_first_in_doc[run_offsets(*keys.T, doc_ids)[:-1]] = True
        key_starts = key_offsets[:-1]
        yield pa.record_batch(
            {
                **keys_to_columns(keys[key_starts]),
                "count": segment_sums(is_first_in_doc, key_offsets),
                "holder": doc_ids[key_starts],
            }
        )


def _build_shard_row(lines: pa.Table) -> pa.Table:
    keys = keys_from_columns(lines)
    perfect_hash = PerfectHash.of(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = lines["count"].to_numpy()[slot_order]
    arrays = (
        perfect_hash.words,
        perfect_hash.levels,
        _fingerprints(keys[slot_order]),
        counts.astype(np.min_scalar_type(counts.max())),
        lines["holder"].to_numpy()[slot_order][counts > 1],
    )
    serialized = {name: [array.tobytes()] for name, array in zip(SHARD_ARRAYS, arrays)}
    return pa.table({"shard": lines["shard"][:1], **serialized})
