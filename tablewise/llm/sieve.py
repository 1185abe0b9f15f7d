"""A cheap minimizer-based prefilter that rules out unique windows of a corpus without missing any duplicates.

A window's anchor (minimizer) is its n-gram with the smallest hash. Equal windows have the same anchor at the same
offset, and adjacent windows usually share one, so anchors are sparse. A window with a unique anchor cannot repeat.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewise.llm.arrays import GOLDEN_GAMMA, run_offsets, split_batches, window_hashes
from tablewise.llm.census import Occurrences, find_duplicate_key_positions

MAX_WINDOW = (1 << 16) - 1

_BLOCK_SIZE = 1 << 15
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Runs(NamedTuple):
    """Runs of windows sharing an anchor: the first window's position in its text, window count and anchor position."""

    firsts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    def packed(self) -> np.ndarray:
        """Pack each run into one integer. Within a text, the packed values sort by position."""
        return self.firsts << 32 | self.sizes << 16 | (self.anchors - self.firsts)

    @staticmethod
    def unpack(packed_runs: np.ndarray) -> "Runs":
        """Decode the integers produced by ``packed``."""
        return Runs(
            packed_runs >> 32,
            packed_runs >> 16 & MAX_WINDOW,
            (packed_runs >> 32) + (packed_runs & MAX_WINDOW),
        )


def find_candidate_runs(
    corpus: DataFrame,
    tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    window: int,
    ngram_size: int,
    expected_symbols: int,
    across_documents: bool = False,
    hot_occurrences: float = math.inf,
) -> DataFrame:
    """Return runs covering each document's duplicate windows, optionally only those duplicated ``across_documents``.

    ``tokenize`` converts texts to a ragged array of integers. The output is that of ``find_duplicate_key_positions``,
    with packed ``Runs`` in ``places``. Unless the text is periodic, about 2 in ``window - ngram_size + 2`` symbols
    start an anchor.
    """
    if not 1 <= ngram_size <= window <= MAX_WINDOW:
        raise ValueError(
            f"A window has from 1 to {MAX_WINDOW} symbols, and its grams must fit into it."
        )

    def extract_anchor_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Occurrences]:
        for batch in split_batches(batches):
            symbols, offsets = tokenize(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            for start in range(0, len(symbols) - window + 1, _BLOCK_SIZE):
                hashes, run_bounds, anchors = _select_anchors(
                    symbols[start : start + _BLOCK_SIZE + window - 1],
                    window,
                    ngram_size,
                )
                doc_idx = np.searchsorted(offsets, start + anchors, "right") - 1
                shift = start - offsets[doc_idx]
                run_starts = np.maximum(run_bounds[:-1] + shift, 0)
                run_ends = np.minimum(
                    run_bounds[1:] + shift,
                    offsets[doc_idx + 1] - offsets[doc_idx] - window + 1,
                )
                in_bounds = run_starts < run_ends
                packed_runs = Runs(
                    run_starts, run_ends - run_starts, anchors + shift
                ).packed()
                yield Occurrences(
                    hashes[in_bounds],
                    doc_ids[doc_idx[in_bounds]],
                    packed_runs[in_bounds],
                )

    expected_anchors = 2 * expected_symbols // (window - ngram_size + 2)
    return find_duplicate_key_positions(
        corpus,
        extract_anchor_occurrences,
        expected_anchors,
        "doc_id" if across_documents else None,
        hot_occurrences,
    )


def _select_anchors(
    symbols: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors' hashes, window run boundaries and positions. Ties go to the leftmost n-gram."""
    hashes = window_hashes(symbols, ngram_size)
    # Store the position in the low 32 bits so that a plain minimum also gives the argmin.
    minima = hashes * np.uint64(GOLDEN_GAMMA) & ~_LOW_32_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_covered = 1
    ngrams_per_window = window - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    run_bounds = run_offsets(minima)
    positions = (minima[run_bounds[:-1]] & _LOW_32_MASK).astype(np.int64)
    return hashes[positions], run_bounds, positions
