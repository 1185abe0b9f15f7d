"""Remove long byte substrings that occurred earlier in the corpus, using a sparse suffix array.

Equal windows have the same anchor at the same offset (see ``sieve``), so only the suffixes that start at anchors are
sorted, and the array splits into one independent partition per anchor. A *fragment* is one occurrence of an anchor
plus the surrounding bytes that its windows cover. Fragments are sorted twice: by the suffix starting at the anchor,
and by the reversed text before it. Two fragments share the window that starts ``t`` bytes before the anchor if and only
if they match on ``t`` bytes backwards and on the rest forwards, which the two longest common prefix (LCP) arrays show.

Fragments are sorted once map-side, which drops those that are fully duplicated within their batch, and once after the
shuffle. To avoid skew, the windows of a hot anchor are shuffled individually, keyed by their own hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tablewise.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flat_bytes,
    flatten_lists,
    mix64,
    parent_indices,
    run_offsets,
    split_batches,
    string_hashes,
)
from tablewise.llm.documents import (
    deduplicate_by_id,
    repartition_and_sort_by_id,
    select_text_columns,
    total_bytes,
)
from tablewise.llm.sieve import Runs, find_candidate_runs
from tablewise.llm.spans import SPANS_TYPE, merge, merge_span_lists, without
from tablewise.llm.suffix_sort import Suffixes

MIN_REPEAT_BYTES = 100
HOT_ANCHOR_OCCURRENCES = 20_000

_BYTES_PER_SORT = 800_000
# ``anchor`` is an offset into ``bytes``. If both are null, the row is a known duplicate span ending at ``end``.
_FRAGMENTS_SCHEMA = (
    "key long, doc_id long, start int, end int, anchor int, bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    hot_occurrences: int = HOT_ANCHOR_OCCURRENCES,
) -> DataFrame:
    """Remove each byte covered by a ``min_bytes`` substring that also starts earlier in the text or at a lower id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans, and the ``kept`` bytes, which are invalid UTF-8 if
    a span splits a character. Substrings may overlap, never cross documents, and are matched against the original
    input. ``hot_occurrences`` limits the fragments that one sort must hold per anchor, and never changes the result.

    Null text is treated as empty, and long texts are searched in full. Among identical texts, the lowest id is kept.
    The input first goes through ``deduplicate_by_id``. Other columns are ignored, and empty input gives empty output.
    """
    corpus = select_text_columns(deduplicate_by_id(docs))
    sorter = _FragmentSorter(min_bytes, max(min_bytes // 3, 1))
    partitioned_docs = repartition_and_sort_by_id(corpus)
    n_bytes = total_bytes(corpus)
    candidates = find_candidate_runs(
        partitioned_docs,
        flat_bytes,
        sorter.window,
        sorter.gram,
        n_bytes,
        hot_occurrences=hot_occurrences,
    )
    duplicate_spans = (
        partitioned_docs.join(candidates, "doc_id")
        .mapInArrow(sorter.cut_fragments, _FRAGMENTS_SCHEMA)
        .repartition("key")
        .sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(sorter.find_repeats, "doc_id long, start int, end int")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    return partitioned_docs.join(duplicate_spans, "doc_id", "left").mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"
    )


@dataclass(frozen=True)
class _FragmentSorter:
    window: int
    gram: int

    @property
    def fragments_per_sort(self) -> int:
        return max(_BYTES_PER_SORT // self.window, 2)

    def cut_fragments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extract a fragment for each candidate run, and resolve duplicates within the batch."""
        for batch in split_batches(batches):
            data, offsets = flat_bytes(batch["text"])
            byte_windows = _sliding_byte_windows(data, 2 * self.window)
            packed_runs, list_offsets = flatten_lists(batch["places"])
            doc_idx = parent_indices(list_offsets)
            is_hot = (
                np.arange(len(doc_idx)) - list_offsets[doc_idx]
                < batch["n_hot"].to_numpy()[doc_idx]
            )
            doc_ids = batch["doc_id"].to_numpy()[doc_idx]
            packed_runs = packed_runs.to_numpy()
            run_order = np.lexsort((packed_runs, doc_ids))
            for chunk_start in range(0, len(run_order), self.fragments_per_sort):
                chunk = run_order[chunk_start : chunk_start + self.fragments_per_sort]
                runs = Runs.unpack(packed_runs[chunk])
                doc_starts = offsets[doc_idx[chunk]]
                fragments = _build_fragment_batch(
                    keys=string_hashes(
                        _extract_byte_slices(
                            byte_windows,
                            doc_starts + runs.anchors,
                            np.full(len(chunk), self.gram),
                        )
                    ),
                    doc_ids=doc_ids[chunk],
                    starts=runs.firsts,
                    anchors=runs.anchors - runs.firsts,
                    contents=_extract_byte_slices(
                        byte_windows,
                        doc_starts + runs.firsts,
                        runs.sizes + self.window - 1,
                    ),
                )
                key_order = np.argsort(fragments["key"].to_numpy(), kind="stable")
                yield from self._combine(
                    fragments.take(key_order), is_hot[chunk][key_order]
                )

    def find_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans of sorted fragments.

        A key's earlier fragments are carried over to the next chunk only if they contain a window's first occurrence.
        """
        carryover = []
        for batch in batches:
            yield batch.filter(batch["bytes"].is_null()).select(
                ["doc_id", "start", "end"]
            )
            unresolved = batch.filter(batch["bytes"].is_valid())
            for chunk_start in range(0, len(unresolved), self.fragments_per_sort):
                fragments = pa.concat_batches(
                    [*carryover, unresolved.slice(chunk_start, self.fragments_per_sort)]
                )
                is_duplicate, is_first = self._judge_windows(fragments)
                yield self._span_rows(fragments, is_duplicate).select(
                    ["doc_id", "start", "end"]
                )
                keys = fragments["key"].to_numpy()
                carryover = [
                    fragments.filter((keys == keys[-1]) & is_first.any(axis=0))
                ]

    def _combine(
        self, fragments: pa.RecordBatch, is_hot: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        is_duplicate, is_first = self._judge_windows(fragments)
        shuffle_by_anchor = is_first.any(axis=0) & ~is_hot
        yield fragments.filter(shuffle_by_anchor)
        yield self._span_rows(fragments, is_duplicate & ~shuffle_by_anchor)

        anchor_offsets, fragment_idx = np.nonzero(is_first[:, is_hot])
        hot_fragments = fragments.filter(is_hot)
        data, offsets = flat_bytes(hot_fragments["bytes"])
        byte_windows = _sliding_byte_windows(data, self.window)
        window_offsets = (
            hot_fragments["anchor"].to_numpy()[fragment_idx] - anchor_offsets
        )
        doc_ids = hot_fragments["doc_id"].to_numpy()[fragment_idx]
        starts = hot_fragments["start"].to_numpy()[fragment_idx] + window_offsets
        for chunk_start in range(0, len(anchor_offsets), self.fragments_per_sort):
            chunk = slice(chunk_start, chunk_start + self.fragments_per_sort)
            windows = _extract_byte_slices(
                byte_windows,
                offsets[fragment_idx[chunk]] + window_offsets[chunk],
                np.full(len(anchor_offsets[chunk]), self.window),
            )
            yield _build_fragment_batch(
                string_hashes(windows),
                doc_ids[chunk],
                starts[chunk],
                anchor_offsets[chunk],
                windows,
            )

    def _judge_windows(
        self, fragments: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the windows that occur in an earlier fragment and of those that occur for the first time.

        Both masks are indexed by the anchor's offset within the window, then by fragment. The fragments must be sorted
        by key, document and position.
        """
        key_offsets = run_offsets(fragments["key"].to_numpy())
        data, offsets = flat_bytes(fragments["bytes"])
        prefix_lengths = fragments["anchor"].to_numpy().astype(np.int64)
        suffix_lengths = np.diff(offsets) - prefix_lengths
        anchors = offsets[:-1] + prefix_lengths
        anchor_offsets = np.arange(self.window - self.gram + 1)
        forward_order, forward_lcp = Suffixes(
            _sliding_byte_windows(data, self.window + 1)[anchors], suffix_lengths
        ).sort(key_offsets)
        backward_order, backward_lcp = Suffixes(
            _sliding_byte_windows(data[::-1], len(anchor_offsets))[len(data) - anchors],
            prefix_lengths,
        ).sort(key_offsets)
        forward_rank = np.argsort(forward_order)
        backward_rank = np.argsort(backward_order)

        has_window = (prefix_lengths >= anchor_offsets[:, None]) & (
            suffix_lengths >= self.window - anchor_offsets[:, None]
        )
        is_first = np.zeros_like(has_window)
        for anchor_offset in anchor_offsets:
            fragment_idx = np.flatnonzero(has_window[anchor_offset])
            forward_group = np.cumsum(forward_lcp < self.window - anchor_offset)[
                forward_rank[fragment_idx]
            ]
            backward_group = np.cumsum(backward_lcp < anchor_offset)[
                backward_rank[fragment_idx]
            ]
            is_first[
                anchor_offset,
                fragment_idx[
                    np.unique(forward_group << 32 | backward_group, return_index=True)[
                        1
                    ]
                ],
            ] = True
        return has_window & ~is_first, is_first

    def _span_rows(
        self, fragments: pa.RecordBatch, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        """Build merged span rows. A fragment's windows all contain its anchor, so its duplicates form a single span."""
        has_duplicate = is_duplicate.any(axis=0)
        anchors = (fragments["start"].to_numpy() + fragments["anchor"].to_numpy())[
            has_duplicate
        ]
        max_anchor_offset = (
            len(is_duplicate) - 1 - is_duplicate[::-1, has_duplicate].argmax(axis=0)
        )
        ends = anchors - is_duplicate[:, has_duplicate].argmax(axis=0) + self.window
        doc_ids, starts, ends = merge(
            fragments["doc_id"].to_numpy()[has_duplicate],
            anchors - max_anchor_offset,
            ends,
        )
        return _build_fragment_batch(mix64(doc_ids), doc_ids, starts, ends=ends)


def _build_fragment_batch(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    anchors: np.ndarray | None = None,
    contents: pa.Array | None = None,
    ends: np.ndarray | None = None,
) -> pa.RecordBatch:
    def cast_or_nulls(
        values: np.ndarray | pa.Array | None, dtype: pa.DataType
    ) -> pa.Array:
        return pa.nulls(len(keys), dtype) if values is None else pc.cast(values, dtype)

    return pa.record_batch(
        {
            "key": keys.view(np.int64),
            "doc_id": doc_ids,
            "start": cast_or_nulls(starts, pa.int32()),
            "end": cast_or_nulls(ends, pa.int32()),
            "anchor": cast_or_nulls(anchors, pa.int32()),
            "bytes": cast_or_nulls(contents, pa.binary()),
        }
    )


def _sliding_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-padded view of the ``width`` bytes starting at each position, including the end position."""
    return sliding_window_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)


def _extract_byte_slices(
    byte_windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    width = sizes.max(initial=0)
    return binary_array(
        byte_windows[starts, :width][np.arange(width) < sizes[:, None]],
        sizes_to_offsets(sizes),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = flat_bytes(batch["text"])
        spans = merge_span_lists(batch["spans"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": spans.to_arrow(),
                "kept": without(data, offsets, spans),
            }
        )
