"""Per-task steps of the Jaccard similarity join: generate candidate pairs for each tile, prune them, and verify them.

Input rows are sorted by ``TILE_KEY`` and then by ``block``. A single-block tile is self-joined, and a two-block tile
is the cross join of its blocks. Rows with the same ``core`` are never paired.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewise.llm.arrays import (
    SLICE_BYTES,
    flat_bytes,
    mix64,
    parent_indices,
    slices_by_size,
    ranges,
    run_offsets,
)
from tablewise.llm.minhash import SIGNATURE_DTYPE, MinHashConfig, filter_candidate_pairs

TILE_KEY = ("bucket", "band", "low_block", "high_block")

_PAIR_BATCH_SIZE = 1 << 18
_BITSET_BATCH_SIZE = 1 << 13
_BITSET_WORDS = 128


def prune(
    matching: MinHashConfig, columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that appear in at least one candidate pair, projected to ``columns``."""
    min_matches = matching.matches_needed()
    for batch in _align_batches_to_tiles(batches):
        is_paired = np.zeros(len(batch), bool)
        for left, right in _iter_candidate_pairs(batch, matching, min_matches):
            is_paired[left] = is_paired[right] = True
        yield batch.select(columns).filter(is_paired)


def count_links(
    matching: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each matched row, yield the minimum id of its component in the tile and its matches' total ``n_copies``."""
    min_matches = matching.matches_needed()
    for batch in _align_batches_to_tiles(batches):
        doc_ids = batch["doc_id"].to_numpy()
        n_copies = batch["n_copies"].to_numpy()
        n_links = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for left, right, _ in _iter_similar_pairs(batch, matching, min_matches):
            np.add.at(n_links, np.append(left, right), n_copies[np.append(right, left)])
            _union_sets(roots, left, right)
        min_ids = doc_ids.copy()
        np.minimum.at(min_ids, roots, doc_ids)
        yield pa.record_batch(
            {"node": doc_ids, "other": min_ids[roots], "n_links": n_links}
        ).filter(n_links > 0)


def list_pairs(
    matching: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document ids and Jaccard similarity of each similar pair, with the lower block's id on the left."""
    min_matches = matching.matches_needed()
    for batch in _align_batches_to_tiles(batches):
        for left, right, jaccard in _iter_similar_pairs(batch, matching, min_matches):
            doc_ids = batch["doc_id"]
            yield pa.record_batch(
                {
                    "left_id": doc_ids.take(left),
                    "right_id": doc_ids.take(right),
                    "jaccard": jaccard,
                }
            )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*[batch[name].to_numpy() for name in TILE_KEY])


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the input into small batches that end on tile boundaries."""
    remainder = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*remainder, batch])
        tile_starts = _tile_offsets(batch)[:-1]
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy()
            for name in {"signature", "text"} & {*batch.schema.names}
        )
        for part in slices_by_size(
            np.add.reduceat(sizes, tile_starts)[:-1], SLICE_BYTES
        ):
            yield batch[tile_starts[part.start] : tile_starts[part.stop]]
        remainder = [batch[tile_starts[-1] :]]
    yield from remainder


def _iter_candidate_pairs(
    batch: pa.RecordBatch, matching: MinHashConfig, min_matches: dict[int, int]
) -> Iterator[tuple]:
    """Yield batches of row index pairs that did not collide in an earlier LSH band and that pass the Bayesian tests."""
    signatures = (
        flat_bytes(batch["signature"])[0].view(SIGNATURE_DTYPE).reshape(len(batch), -1)
    )
    banded = signatures.reshape(len(batch), matching.bands, -1)
    band_keys = np.ascontiguousarray(
        (banded @ mix64(np.arange(1, matching.values_per_band + 1))).T
    )
    band = batch["band"].to_numpy()
    tile_offsets = _tile_offsets(batch)
    rows = np.arange(len(batch))
    block_offsets = run_offsets(parent_indices(tile_offsets), batch["block"].to_numpy())
    cores = batch["core"].to_numpy()
    is_single_block = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    candidate_starts = np.where(
        is_single_block, rows + 1, block_offsets[parent_indices(block_offsets) + 1]
    )
    n_candidates = tile_offsets[parent_indices(tile_offsets) + 1] - candidate_starts
    for part in slices_by_size(n_candidates, _PAIR_BATCH_SIZE):
        left = np.repeat(rows[part], n_candidates[part])
        right = ranges(candidate_starts[part], n_candidates[part])
        cores_differ = cores[left] != cores[right]
        left = left[cores_differ]
        right = right[cores_differ]
        for earlier_band, keys in enumerate(band_keys[: band[part].max()]):
            is_new = (keys[left] != keys[right]) | (band[left] <= earlier_band)
            left, right = left[is_new], right[is_new]
        yield filter_candidate_pairs(signatures, left, right, min_matches)


def _iter_similar_pairs(
    batch: pa.RecordBatch, matching: MinHashConfig, min_matches: dict[int, int]
) -> Iterator[tuple]:
    """Yield batches of row indices and Jaccard similarities for the candidate pairs that meet the threshold."""
    shingles, shingle_offsets = matching.shingle_sets(batch["text"])
    sizes = np.diff(shingle_offsets)
    tile_offsets = _tile_offsets(batch)
    for left, right in _iter_candidate_pairs(batch, matching, min_matches):
        overlaps = np.zeros(len(left), np.int64)
        tile_indices = parent_indices(tile_offsets)[left]
        for start, end in pairwise(run_offsets(tile_indices)):
            first, stop = tile_offsets[tile_indices[start] : tile_indices[start] + 2]
            tile_shingles = shingles[shingle_offsets[first] : shingle_offsets[stop]]
            overlaps[start:end] = _intersection_sizes(
                tile_shingles,
                sizes[first:stop],
                left[start:end] - first,
                right[start:end] - first,
            )
        union_sizes = sizes[left] + sizes[right] - overlaps
        is_similar = matching.reaches_threshold(overlaps, union_sizes)
        yield left[is_similar], right[is_similar], (overlaps / union_sizes)[is_similar]


def _intersection_sizes(
    members: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for pairs of concatenated sets, using bitsets of the members found in multiple sets."""
    _, inverse, counts = np.unique(members, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bits = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    overlaps = np.zeros(len(left), np.int64)
    n_words = bits.max(initial=-1) // 64 + 1
    for word in range(0, n_words, _BITSET_WORDS):
        width = min(_BITSET_WORDS, n_words - word)
        in_range = (bits >= 64 * word) & (bits < 64 * (word + width))
        membership = np.zeros((len(sizes), 64 * width), bool)
        membership[rows[in_range], bits[in_range] - 64 * word] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        for start in range(0, len(left), _BITSET_BATCH_SIZE):
            part = slice(start, start + _BITSET_BATCH_SIZE)
            overlaps[part] += np.bitwise_count(
                bitsets[left[part]] & bitsets[right[part]]
            ).sum(axis=1, dtype=np.int64)
    return overlaps


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of paired rows in place. ``roots`` is fully path-compressed on entry and on return."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
