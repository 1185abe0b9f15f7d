"""Vectorized merging and removal of text spans."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewise.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    covered,
    flatten_lists,
    list_array,
    parent_indices,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


class Spans(NamedTuple):
    """Sorted half-open spans with positions relative to their text. ``bounds`` holds the list offsets per text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array with one ``SPANS_TYPE`` list per text."""
        fields = [self.starts.astype(np.int32), self.ends.astype(np.int32)]
        return list_array(
            pa.StructArray.from_arrays(fields, ["start", "end"]), self.bounds
        )


def merge(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document, and return them sorted."""
    unique_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
    starts = np.sort(doc_idx << 32 | starts)
    ends = np.sort(doc_idx << 32 | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return unique_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def merge_span_lists(span_lists: pa.Array) -> Spans:
    """Merge each ``SPANS_TYPE`` list into maximal spans. A null list is treated as empty."""
    spans, offsets = flatten_lists(span_lists)
    doc_idx, starts, ends = merge(
        parent_indices(offsets),
        spans.field("start").to_numpy(),
        spans.field("end").to_numpy(),
    )
    return Spans(starts, ends, np.searchsorted(doc_idx, np.arange(len(offsets))))


def without(data: np.ndarray, offsets: np.ndarray, spans: Spans) -> pa.Array:
    """Return the texts of a ragged byte array with the given spans removed."""
    doc_starts = offsets[parent_indices(spans.bounds)]
    keep_mask = ~covered(len(data), doc_starts + spans.starts, doc_starts + spans.ends)
    return binary_array(
        data[keep_mask],
        offsets - sizes_to_offsets(spans.ends - spans.starts)[spans.bounds],
    )
