"""Find maximal pairs in a word sequence whose two occurrences are adjacent or overlapping.

A maximal pair is two occurrences of a phrase that differ in both the preceding and the following word. Pairs are
enumerated by a bottom-up traversal of the suffix array's LCP interval tree (Abouelhoda, Kurtz and Ohlebusch, 2004).
Suffixes from different children of an interval form right-maximal pairs. Each interval groups its suffixes by preceding
word, so pairs drawn from different groups are also left-maximal.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tablewise.llm.arrays import parent_indices, run_offsets


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling and return it with the ranks for prefix lengths 1, 2, 4, ...

    ``words`` must contain non-negative integer IDs and end with a unique sentinel.
    """
    ranks = [words.astype(np.int32)]
    while True:
        prefix_length = 1 << len(ranks) - 1
        keys = ranks[-1].astype(np.int64) << 32
        keys[:-prefix_length] += ranks[-1][prefix_length:]
        order = np.argsort(keys)
        group_offsets = run_offsets(keys[order])
        next_ranks = np.empty(len(words), np.int32)
        if len(group_offsets) > len(words):
            return order, ranks
        next_ranks[order] = parent_indices(group_offsets)
        ranks.append(next_ranks)


def common_prefix_lengths(
    ranks: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of distinct suffixes, using ``suffix_array`` ranks."""
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks))):
        lcp[ranks[level][left + lcp] == ranks[level][right + lcp]] += 1 << level
    return lcp


@dataclass(slots=True)
class _Interval:
    """An LCP interval: ``size`` suffixes sharing a ``depth``-word prefix, in sorted lists keyed by preceding word."""

    depth: int
    size: int
    classes: dict[int, list[int]]

    def absorb(
        self, child: "_Interval", words: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Merge in a child interval and yield the tandem pairs between the two, iterating only the smaller side."""
        smaller, larger = (
            (child.classes, self.classes)
            if child.size <= self.size
            else (self.classes, child.classes)
        )
        for left_word, starts in smaller.items():
            for start in starts:
                first = max(start - self.depth, 1)
                last = start + self.depth
                # Only words in range can precede a match, so check just those when the classes outnumber them.
                candidates = (
                    larger.keys()
                    if len(larger) <= 2 * self.depth
                    else larger.keys() & words[first - 1 : last]
                )
                for other_starts in (
                    larger[word] for word in candidates if word != left_word
                ):
                    for other_start in other_starts[
                        bisect_left(other_starts, first) : bisect_right(
                            other_starts, last
                        )
                    ]:
                        yield min(start, other_start), abs(
                            start - other_start
                        ), self.depth
        for left_word, starts in smaller.items():
            for start in starts:
                insort(larger.setdefault(left_word, []), start)
        self.size, self.classes = self.size + child.size, larger


def find_tandem_pairs(words: np.ndarray, min_length: int) -> np.ndarray:
    """Return a (start, distance, length) row for each maximal pair with ``max(distance, min_length) <= length``.

    ``words`` must start and end with unique sentinels.
    """
    order, ranks = suffix_array(words)
    lcp = np.append(common_prefix_lengths(ranks, order[:-1], order[1:]), 0)
    lcp[lcp < min_length] = 0
    # Skip subtrees with a single preceding word, since they contain no maximal pair. For a periodic run, this leaves
    # only the subtrees for its start.
    subtree_ids = np.cumsum(np.append(0, lcp[:-1] == 0))
    left_words = words[order - 1]
    is_left_diverse = np.isin(
        subtree_ids,
        subtree_ids[:-1][(lcp[:-1] > 0) & (left_words[:-1] != left_words[1:])],
    )
    pairs = _traverse_lcp_intervals(
        words.tolist(), order[is_left_diverse].tolist(), lcp[is_left_diverse].tolist()
    )
    return np.fromiter(pairs, (np.int64, 3))


def _traverse_lcp_intervals(
    words: Sequence[int], suffixes: Sequence[int], lcp: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield tandem pairs bottom-up using a stack of open intervals. ``lcp`` holds each suffix's LCP with the next."""
    stack = []
    for start, depth in zip(suffixes, lcp):
        child = _Interval(depth, 1, {words[start - 1]: [start]})
        while stack and stack[-1].depth >= depth:
            yield from stack[-1].absorb(child, words)
            child = stack.pop()
        if depth:
            child.depth = depth
            stack.append(child)
