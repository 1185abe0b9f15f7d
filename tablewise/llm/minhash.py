"""Word shingling, MinHash signatures and Bayesian early pruning of candidate pairs.

Two signatures match at each position with probability equal to the Jaccard similarity. Signatures are compared in small
blocks, and a pair is pruned once its posterior probability of reaching the threshold falls below a tolerance
(Satuluri and Parthasarathy, 2012).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tablewise.llm.arrays import (
    TokenizedWords,
    sizes_to_offsets,
    mix64,
    parent_indices,
    ranges,
    run_offsets,
    window_hashes,
)

# MinHash values are truncated to 16 bits. Collisions slightly increase the match rate but never reduce it.
SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for text similarity, LSH banding and candidate pruning.

    A pair is a candidate if all values in any one band match. With the defaults, the false negative rate from banding
    and pruning is below 1 in 5 million at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    values_per_band: int = 5
    values_per_test: int = 20
    tolerance: float = 1e-8

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.values_per_band,
            self.values_per_test,
        )
        if min(sizes) < 1 or not 0 < self.threshold <= 1 or not 0 <= self.tolerance < 1:
            raise ValueError(
                "Sizes must be positive, the threshold in (0, 1] and the tolerance in [0, 1)."
            )

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return self.bands * self.values_per_band

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of each text as a ragged array."""
        words = TokenizedWords(texts)
        padded, starts, offsets = self._padded(words.hashes(), words.bounds)
        return mix64(window_hashes(padded, self.shingle_words)[starts]), offsets

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles of each text as collision-free integer IDs."""
        words = TokenizedWords(texts)
        padded, starts, offsets = self._padded(
            words.strings().dictionary_encode().indices.to_numpy() + 1, words.bounds
        )
        ngrams = sliding_window_view(padded, self.shingle_words)[starts]
        shingles = pa.Array.from_buffers(
            pa.binary(4 * self.shingle_words), len(ngrams), [None, pa.py_buffer(ngrams)]
        )
        packed_keys = np.sort(
            parent_indices(offsets) << 32
            | shingles.dictionary_encode().indices.to_numpy()
        )
        packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
        return packed_keys & 0xFFFFFFFF, np.searchsorted(
            packed_keys, np.arange(len(offsets)) << 32
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per text from its ``shingle_hashes``. Every text must have at least one shingle."""
        keys = hashes.astype(np.uint32) | np.uint32(1)
        multipliers = mix64(np.arange(1, self.n_values + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(keys * multiplier, offsets[:-1])
                for multiplier in multipliers
            ]
        )
        return mix64(min_hashes).astype(SIGNATURE_DTYPE)

    def matches_needed(self) -> dict[int, int]:
        """Map the number of values compared to the minimum number of matches required to keep a pair.

        Under a uniform prior, m matches in n give the posterior Beta(m + 1, n - m + 1). Its mass above the threshold t
        equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        threshold = Fraction(str(self.threshold))
        min_matches = {}
        for n in [
            *range(self.values_per_test, self.n_values, self.values_per_test),
            self.n_values,
        ]:
            pmf = (
                math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                for m in range(n)
            )
            min_matches[n] = sum(
                posterior < self.tolerance for posterior in accumulate(pmf)
            )
        return min_matches

    def reaches_threshold(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity is at least the threshold, using integers to avoid rounding errors."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def _padded(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad each text and return the tokens, shingle starts and offsets. A short text yields one shingle."""
        n_words = np.diff(offsets)
        pad_width = self.shingle_words
        n_shingles = np.maximum(n_words - pad_width + 1, np.minimum(n_words, 1))
        starts = ranges(offsets[:-1] + pad_width * np.arange(len(n_words)), n_shingles)
        return (
            np.insert(tokens, np.repeat(offsets[1:], pad_width), 0),
            starts,
            sizes_to_offsets(n_shingles),
        )


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that meet every ``matches_needed`` cutoff, pruning each pair at its first failure."""
    matches, start = np.zeros(len(left), np.int32), 0
    for stop, cutoff in min_matches.items():
        block = np.ascontiguousarray(signatures[:, start:stop])
        matches += (block.take(left, axis=0) == block.take(right, axis=0)).sum(
            axis=1, dtype=np.int32
        )
        passed, start = matches >= cutoff, stop
        left = left[passed]
        right = right[passed]
        matches = matches[passed]
    return left, right
