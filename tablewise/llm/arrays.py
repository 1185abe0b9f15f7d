"""Flat NumPy views of Arrow string and list arrays, for vectorized processing of documents within a task.

A ragged array is stored as flat values plus ``offsets``: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_SHORT_SPAN_BYTES = 128
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of a ragged array. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices. A slice may exceed ``limit`` by less than the size of its last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside a span. Spans must be sorted and non-overlapping."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def text_slices(strings: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole strings into slices of about ``limit`` bytes to bound downstream memory usage."""
    return slices_by_size(pc.binary_length(strings).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], limit)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Short spans are hashed in vectorized passes of eight bytes each."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        sizes.astype(np.uint64) * np.uint64(GOLDEN_GAMMA)
        + (blocks[starts] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip"))
    )
    pending = np.flatnonzero(sizes <= _SHORT_SPAN_BYTES)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        pending = pending[sizes[pending] > offset]
        next_blocks = blocks[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
            sizes[pending] - offset, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] + next_blocks)
    long_indices = np.flatnonzero(sizes > _SHORT_SPAN_BYTES)
    long_spans = (
        padded[start:end]
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_spans), np.uint64, len(long_indices)
    )
    return hashes


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    data, offsets = flat_bytes(strings)
    return span_hashes(data, offsets[:-1], offsets[1:])


def window_hashes(
    symbols: np.ndarray, length: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute the polynomial rolling hash of each window of ``length`` symbols in O(log length) passes."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    if length == 1:
        return symbols.astype(np.uint64)
    half_length = length // 2
    half_hashes = window_hashes(symbols, half_length, base)
    hashes = half_hashes[:-half_length] * np.uint64(pow(base, half_length, 1 << 64))
    hashes += half_hashes[half_length:]
    return (
        hashes[:-1] * np.uint64(base) + symbols[length - 1 :] if length % 2 else hashes
    )


class TokenizedWords:
    """A batch of texts split into words on ASCII whitespace.

    ``starts`` and ``ends`` index into ``data``. ``bounds`` and ``byte_bounds`` hold each text's word and byte offsets.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_bounds = flat_bytes(texts)
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)
