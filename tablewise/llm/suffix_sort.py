"""Sort suffixes with merge sort, using logarithmic-time comparisons.

Two suffixes are compared by finding their longest common prefix (LCP) with a binary search over polynomial prefix
hashes, then comparing the next byte. A hash collision can only misorder a suffix, so the final order is verified byte
by byte, and the sort falls back to exact byte comparisons if verification fails.
"""

from collections.abc import Callable

import numpy as np

from tablewise.llm.arrays import GOLDEN_GAMMA, parent_indices


class Suffixes:
    """Truncated suffixes. Suffix ``i`` is the first ``lengths[i]`` bytes of row ``i``, which needs one extra byte."""

    def __init__(
        self, rows: np.ndarray, lengths: np.ndarray, base: int = GOLDEN_GAMMA
    ) -> None:
        self._rows, self._lengths = rows, lengths
        self._hashes = np.zeros(rows.shape, np.uint64)
        np.multiply(
            rows[:, :-1],
            np.cumprod(np.full(rows.shape[1] - 1, base, np.uint64)),
            out=self._hashes[:, 1:],
        )
        np.cumsum(self._hashes, axis=1, out=self._hashes)

    def sort(self, group_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array of each group of consecutive suffixes, and each entry's LCP with its predecessor.

        ``group_offsets`` holds the group boundaries. The LCP is -1 for the first entry of a group.
        """
        non_first_idx = np.flatnonzero(np.diff(parent_indices(group_offsets)) == 0) + 1
        lcp = np.full(len(self._rows), -1)
        for compute_lcp in (self._hashed_extension, self._exact_extension):
            order = merge_sort(
                group_offsets,
                lambda left, right: self._precedes(
                    left, right, compute_lcp(left, right)
                ),
            )
            lcp[non_first_idx] = self._exact_extension(
                order[non_first_idx], order[non_first_idx - 1]
            )
            if not self._precedes(
                order[non_first_idx], order[non_first_idx - 1], lcp[non_first_idx]
            ).any():
                break
        return order, lcp

    def _hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        width = self._rows.shape[1]
        hashes = self._hashes.ravel()
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        left = left * width
        right = right * width
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range((width - 1).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            lcp = np.where(
                hashes[left + candidate] == hashes[right + candidate], candidate, lcp
            )
        return lcp

    def _exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_mismatch = self._rows[left] != self._rows[right]
        is_mismatch[
            np.arange(len(left)), np.minimum(self._lengths[left], self._lengths[right])
        ] = True
        return is_mismatch.argmax(axis=1)

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        next_byte_is_less = self._rows[left, lcp] < self._rows[right, lcp]
        return (lcp < self._lengths[right]) & (
            (lcp == self._lengths[left]) | next_byte_is_less
        )


def merge_sort(
    group_offsets: np.ndarray, less_than: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Argsort each group with a stable bottom-up merge sort, vectorized over all the merges of each level."""
    order = np.arange(group_offsets[-1])
    positions = order.copy()
    group_idx = parent_indices(group_offsets)
    starts = group_offsets[group_idx]
    ends = group_offsets[group_idx + 1]
    width = 1
    while (is_active := ends - starts > width).any():
        positions = positions[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
        midpoints = positions - (positions - starts) % (2 * width) + width

        # Skip merging two runs that are already in order at their boundary. This saves most work on equal suffixes.
        boundaries = positions[positions == midpoints]
        needs_merge = np.zeros(len(order) + 1, bool)
        needs_merge[boundaries] = less_than(order[boundaries], order[boundaries - 1])
        in_merge = needs_merge[np.minimum(midpoints, ends)]
        in_left = in_merge & (positions < midpoints)
        in_right = in_merge & (positions >= midpoints)

        # Shift each item of the right run left past all greater items. The left run fills the remaining positions.
        left_items = order[positions[in_left]]
        right_items = order[positions[in_right]]
        right_starts = midpoints[in_right]
        shifts = np.zeros(len(right_items), np.int64)
        for bit in reversed(range(width.bit_length())):
            candidate = np.minimum(shifts + (1 << bit), width)
            shifts = np.where(
                less_than(right_items, order[right_starts - candidate]),
                candidate,
                shifts,
            )
        # Cap each shift at the previous item's, so that even inconsistent comparisons give a valid permutation.
        shifts = np.minimum.accumulate(shifts - right_starts) + right_starts
        is_free = np.zeros(len(order), bool)
        is_free[positions[in_merge]] = True
        is_free[positions[in_right] - shifts] = False
        order[positions[in_right] - shifts], order[is_free] = right_items, left_items
        width *= 2
    return order
