"""Find duplicate hashed keys at scale and return their positions in each document.

A corpus has a key for every few bytes, too many to shuffle as rows. Entries are serialized, a few bytes each, into one
blob per batch and bucket, with enough buckets to keep each one small. If there are so many buckets that a batch would
send only a few entries to each, it is partitioned by bucket group first, and later shuffle stages split the blobs.

A key that is frequent within a batch is pre-aggregated: at most two weighted representative entries go to its bucket.
The remaining occurrences are deferred. They stay serialized in the ``followers`` column, and each deferred blob looks
up each of its keys only once. Intermediate stages pre-aggregate the representatives of many batches in the same way.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    flatten,
    inline,
    lit,
    md5,
    struct,
    transform,
    when,
)

from tablewise.llm.arrays import (
    list_array,
    mix64,
    parent_indices,
    run_offsets,
    segment_sums,
)
from tablewise.operators.joins import never_broadcast
from tablewise.session import shuffle_partitions

ENTRIES_PER_BUCKET = 500_000
MAX_FAN_OUT = 2048

_POSITIONS_SCHEMA = "doc_id long, places array<long>, is_hot boolean"
_FREQUENT_KEY_THRESHOLD = 8
_DEFERRED_ENTRIES_PER_BLOB = 4096
# Only 48 bits of each value are shuffled, so two different values collide with probability 2**-48.
_VALUE_MASK = np.uint64((1 << 48) - 1)
# A key is identified by its home bucket and a 32-bit tag. ``weight`` is the number of occurrences an entry represents.
_ENTRY_DTYPE = np.dtype(
    [
        ("home", "<u4"),
        ("tag", "<u4"),
        ("value", "<u8"),
        ("doc_id", "<i8"),
        ("place", "<i8"),
        ("weight", "<u4"),
    ]
)


class Occurrences(NamedTuple):
    """Key occurrences as parallel arrays. ``places`` holds opaque positions that are returned for duplicate keys."""

    keys: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray
    values: np.ndarray | int = 0


def find_duplicate_key_positions(
    rows: DataFrame,
    extract_occurrences: Callable[[Iterator[pa.RecordBatch]], Iterable[Occurrences]],
    expected: int,
    differing_in: Literal["value", "doc_id"] | None = None,
    hot_occurrences: float = math.inf,
) -> DataFrame:
    """Find the positions of duplicate keys, optionally only those whose occurrences differ in ``differing_in``.

    Returns one row per document with a match: ``doc_id`` and ``places``, where the first ``n_hot`` positions belong to
    keys that occur more than ``hot_occurrences`` times. ``expected`` is the estimated total number of occurrences.
    ``rows`` must have a deterministic order so that a retried task selects the same representative entries.

    About one key in 10,000 has a tag collision with another key, and all their occurrences are treated as one key.
    The result may therefore contain a few false positives, but no false negatives.
    """
    buckets = max(
        shuffle_partitions(rows.sparkSession), expected // ENTRIES_PER_BUCKET + 1
    )
    first_group_size, *later_group_sizes = _shuffle_group_sizes(buckets)

    def partition_input(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_entries(entries, differing_in, first_group_size)
            for entries in _entry_batches(extract_occurrences(batches), buckets)
        )

    def repartition_blobs(
        group_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for bucket, blobs in _group_blobs_by_bucket(batches):
            if bucket < 0:
                yield from (_build_bucket_batch([bucket], [blob]) for blob in blobs)
            else:
                yield _partition_entries(
                    np.concatenate(list(map(_unpack, sorted(blobs)))),
                    differing_in,
                    group_size,
                )

    def reduce_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, blobs in _group_blobs_by_bucket(batches):
            if bucket < 0:
                yield from map(_build_deferred_row, blobs)
            else:
                yield from _find_bucket_duplicates(
                    np.concatenate(list(map(_unpack, blobs))),
                    differing_in,
                    hot_occurrences,
                )

    for stage in (
        partition_input,
        *(partial(repartition_blobs, group_size) for group_size in later_group_sizes),
    ):
        rows = (
            rows.mapInArrow(stage, "bucket int, blob binary")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
    bucket_results = rows.mapInArrow(
        reduce_buckets, f"{_POSITIONS_SCHEMA}, keys array<long>, followers binary"
    )
    frequent_keys = bucket_results.filter(
        "doc_id IS NULL AND followers IS NULL"
    ).select(explode("keys").alias("key"), "is_hot")
    # Each blob produces one lookup row per key, plus one payload row with a negative join key that never matches.
    lookups = transform(
        "keys",
        lambda key: struct(
            key.alias("key"), lit(None).cast("binary").alias("followers")
        ),
    )
    payload = struct((-1 - crc32("followers")).alias("key"), "followers")
    deferred_positions = (
        bucket_results.filter("followers IS NOT NULL")
        .select(
            md5("followers").alias("ticket"),
            array_append(lookups, payload).alias("questions"),
        )
        .select("ticket", inline("questions"))
        .join(never_broadcast(frequent_keys), "key", "left")
        .groupBy("ticket")
        .agg(
            F.max("followers").alias("followers"),
            _collect_by_hot_flag("key", hot=False),
            _collect_by_hot_flag("key", hot=True),
        )
        .mapInArrow(_resolve_deferred_entries, _POSITIONS_SCHEMA)
    )
    return (
        bucket_results.filter("doc_id IS NOT NULL")
        .select(deferred_positions.columns)
        .union(deferred_positions)
        .groupBy("doc_id")
        .agg(
            _collect_by_hot_flag("places", hot=False),
            _collect_by_hot_flag("places", hot=True),
        )
        .select(
            "doc_id",
            flatten(concat("hot", "calm")).alias("places"),
            F.size(flatten("hot")).alias("n_hot"),
        )
    )


def _shuffle_group_sizes(buckets: int) -> list[int]:
    """Return the bucket group size for each shuffle stage, using the fewest stages with roughly equal fan-out."""
    num_stages = max(math.ceil(math.log(buckets, MAX_FAN_OUT)), 1)
    return [
        math.ceil(buckets ** (1 / num_stages)) ** level
        for level in reversed(range(num_stages))
    ]


def _group_blobs_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    pairs = (
        pair
        for batch in batches
        for pair in zip(batch["bucket"].to_pylist(), batch["blob"])
    )
    return (
        (bucket, (blob.as_py() for _, blob in group))
        for bucket, group in groupby(pairs, lambda pair: pair[0])
    )


def _collect_by_hot_flag(column: str, hot: bool) -> Column:
    return collect_list(when(col("is_hot") == hot, col(column))).alias(
        "hot" if hot else "calm"
    )


def _entry_batches(
    occurrences: Iterable[Occurrences], buckets: int
) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for batch in occurrences:
        keys = mix64(batch.keys)
        entries = np.ones(len(batch.keys), _ENTRY_DTYPE)
        entries["home"], entries["tag"] = (keys >> np.uint64(32)) % np.uint64(
            buckets
        ), keys
        entries["doc_id"], entries["place"], entries["value"] = (
            batch.doc_ids,
            batch.places,
            batch.values & _VALUE_MASK,
        )
        buffer.append(entries)
        size += len(entries)
        if size >= ENTRIES_PER_BUCKET:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _keys(entries: np.ndarray) -> np.ndarray:
    return entries["home"].astype(np.int64) << 32 | entries["tag"]


def _group_by_key(
    entries: np.ndarray, field: str | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key sort order, the group offsets, and a mask of ``field`` values unequal to their group's first."""
    keys = _keys(entries)
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    values = entries[field or "value"][order]
    return order, offsets, values != np.repeat(values[offsets[:-1]], np.diff(offsets))


def _combine_weights(entries: np.ndarray, differing_in: str | None) -> np.ndarray:
    """Return the entry weights after pre-aggregating frequent keys.

    For a frequent key, one entry that differs from the first keeps its weight, and all remaining weight moves to the
    first entry. Weights of other keys are unchanged.
    """
    order, offsets, differs = _group_by_key(entries, differing_in)
    sizes = np.diff(offsets)
    input_weights = entries["weight"][order].astype(np.int64)
    keep_mask = np.repeat(sizes <= _FREQUENT_KEY_THRESHOLD, sizes)
    differing_indices = np.flatnonzero(differs)
    keep_mask[
        differing_indices[run_offsets(parent_indices(offsets)[differing_indices])[:-1]]
    ] = True
    weights = input_weights * keep_mask
    weights[offsets[:-1]] += segment_sums(input_weights - weights, offsets)
    unsorted_weights = np.empty_like(weights)
    unsorted_weights[order] = weights
    return unsorted_weights


def _partition_entries(
    entries: np.ndarray, differing_in: str | None, group_size: int
) -> pa.RecordBatch:
    """Assign weighted entries to a bucket in their home group and deferred ones to negative buckets by content hash."""
    entries["weight"] = _combine_weights(entries, differing_in)
    weighted = np.flatnonzero(entries["weight"])
    weighted = entries.take(
        weighted[np.argsort(entries["home"][weighted], kind="stable")]
    )
    target_buckets = (
        weighted["home"] // group_size * group_size
        + hash(entries[0].item()) % group_size
    )
    offsets = run_offsets(target_buckets)
    buckets = target_buckets[offsets[:-1]].tolist()
    chunks = [weighted[start:end] for start, end in pairwise(offsets)]
    deferred = entries.take(np.flatnonzero(entries["weight"] == 0))
    for start in range(0, len(deferred), _DEFERRED_ENTRIES_PER_BLOB):
        buckets.append(-1 - hash(deferred[start].item()) % (1 << 30))
        chunks.append(deferred[start : start + _DEFERRED_ENTRIES_PER_BLOB])
    return _build_bucket_batch(buckets, map(_serialize_entries, chunks))


def _build_bucket_batch(
    buckets: Iterable[int], blobs: Iterable[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {"bucket": pa.array(buckets, pa.int32()), "blob": pa.array(blobs, pa.binary())}
    )


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Transpose entries into byte planes and compress them, so that the many constant bytes take almost no space."""
    return zstandard.compress(
        entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T.tobytes(), 1
    )


def _unpack(blob: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(
        _ENTRY_DTYPE.itemsize, -1
    )
    return np.ascontiguousarray(byte_planes.T).view(_ENTRY_DTYPE).ravel()


def _find_bucket_duplicates(
    entries: np.ndarray, differing_in: str | None, hot_occurrences: float
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate positions by document, and the duplicate keys that may have deferred entries."""
    order, offsets, differs = _group_by_key(entries, differing_in)
    counts = segment_sums(entries["weight"][order], offsets)
    key_indices = parent_indices(offsets)
    is_duplicate = segment_sums(differs, offsets) > 0 if differing_in else counts > 1
    is_hot = counts > hot_occurrences
    for hot in (False, True):
        key_mask = is_duplicate & (is_hot == hot)
        yield _rows(
            **_group_positions_by_document(
                entries.take(order[key_mask[key_indices]]), hot
            )
        )
        frequent_keys = _keys(
            entries.take(
                order[offsets[:-1][key_mask & (counts > _FREQUENT_KEY_THRESHOLD)]]
            )
        )
        yield _rows(
            keys=list_array(frequent_keys, np.array([0, len(frequent_keys)])),
            is_hot=np.array([hot]),
        )


def _build_deferred_row(blob: bytes) -> pa.RecordBatch:
    return _rows(
        keys=pa.array([np.unique(_keys(_unpack(blob)))]), followers=pa.array([blob])
    )


def _resolve_deferred_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the positions of the deferred entries whose keys were found to be duplicates."""
    for batch in batches:
        for blob, cold_keys, hot_keys in zip(
            batch["followers"], batch["calm"], batch["hot"]
        ):
            entries = _unpack(blob.as_py())
            for is_hot, keys in ((False, cold_keys), (True, hot_keys)):
                yield pa.record_batch(
                    _group_positions_by_document(
                        entries[np.isin(_keys(entries), keys.values.to_numpy())], is_hot
                    )
                )


def _group_positions_by_document(
    entries: np.ndarray, is_hot: bool
) -> dict[str, np.ndarray | pa.Array]:
    entries = entries.take(np.argsort(entries["doc_id"]))
    offsets = run_offsets(entries["doc_id"])
    doc_ids = entries["doc_id"][offsets[:-1]]
    positions = list_array(entries["place"].copy(), offsets)
    return {
        "doc_id": doc_ids,
        "places": positions,
        "is_hot": np.full(len(doc_ids), is_hot),
    }


def _rows(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a batch of bucket results, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    int64_list = pa.list_(pa.int64())
    schema = {
        "doc_id": pa.int64(),
        "places": int64_list,
        "is_hot": pa.bool_(),
        "keys": int64_list,
        "followers": pa.binary(),
    }
    return pa.record_batch(
        {
            name: columns.get(name, pa.nulls(num_rows, dtype))
            for name, dtype in schema.items()
        }
    )
