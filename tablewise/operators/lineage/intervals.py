"""Merge the reachable partition ranges of a single asset and convert them to runs of consecutive ordinals.

The number of ranges per asset is usually small and is bounded by its calendar, regardless of log size.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Row

ANY_STATIC_KEY = -1
RANGE_SCHEMA = "struct<distance: int, is_new: boolean, first_static: int, last_static: int, first: int, last: int>"
RUNS_SCHEMA = "array<struct<first: long, last: long, n_seeds: long>>"


class Range(NamedTuple):
    """Windows ``first`` to ``last`` (inclusive) for a span of static keys. ``is_new`` means not yet traversed."""

    distance: int
    is_new: bool
    first_static: int
    last_static: int
    first: int
    last: int


def merge_min_distance_ranges(
    candidates: Sequence[tuple], self_loops: Sequence[Row], farthest: int
) -> list[Range]:
    """Merge ``candidates`` into maximal ranges per static key, keeping each partition's minimum distance.

    ``self_loops`` are the asset's self-dependencies. They are followed transitively, in order of increasing distance.
    """
    queue = sorted(map(Range._make, candidates))
    loops_by_parent = defaultdict(list)
    for loop in self_loops:
        loops_by_parent[loop.parent_static].append(loop)
    queued = set(queue)
    covered = defaultdict(list)
    settled = []
    while queue:
        candidate = heappop(queue)
        for static_no in range(candidate.first_static, candidate.last_static + 1):
            for first, stop in _claim(
                covered[static_no], candidate.first, candidate.last + 1
            ):
                settled.append(
                    segment := Range(
                        candidate.distance,
                        candidate.is_new,
                        static_no,
                        static_no,
                        first,
                        stop - 1,
                    )
                )
                matching_loops = (
                    loops_by_parent[static_no] + loops_by_parent[ANY_STATIC_KEY]
                    if candidate.is_new
                    else []
                )
                for dependent in (
                    set(_self_dependent_ranges(segment, matching_loops, farthest))
                    - queued
                ):
                    queued.add(dependent)
                    heappush(queue, dependent)
    merged = []
    for segment in sorted(settled):
        if (
            merged
            and merged[-1][:4] == segment[:4]
            and merged[-1].last + 1 == segment.first
        ):
            segment = segment._replace(first=merged.pop().first)
        merged.append(segment)
    return merged


def _claim(bounds: list[int], first: int, stop: int) -> list[tuple[int, int]]:
    """Insert a half-open range into ``bounds`` (alternating starts and stops) and return the newly covered parts."""
    low = bisect_left(bounds, first)
    high = bisect_right(bounds, stop)
    start_bound = [] if low % 2 else [first]
    stop_bound = [] if high % 2 else [stop]
    endpoints = start_bound + bounds[low:high] + stop_bound
    bounds[low:high] = start_bound + stop_bound
    return [
        (start, end)
        for start, end in zip(endpoints[::2], endpoints[1::2])
        if start < end
    ]


def _self_dependent_ranges(
    upstream: Range, self_loops: Sequence[Row], farthest: int
) -> Iterator[Range]:
    for loop in self_loops:
        first, last = loop.first_window, loop.last_window
        if loop.timing == "overlap":
            first = max(first, upstream.first - loop.end_shift)
            last = min(last, upstream.last - loop.start_shift)
        if (
            first <= last
            and upstream.first <= loop.to_window
            and upstream.last >= loop.from_window
        ):
            yield Range(
                min(upstream.distance + 1, farthest),
                True,
                loop.first_static,
                loop.last_static,
                first,
                last,
            )


def consecutive_runs(
    settled: Sequence[Range], width: int
) -> list[tuple[int, int, int]]:
    """Return the first ordinal, last ordinal and seed count (partitions at distance 0) of each maximal run.

    ``width`` is the number of static keys. Windows that contain every static key are processed in a single step.
    """
    changes, active, runs = defaultdict(set), set(), []
    for segment in settled:
        for boundary in (segment.first, segment.last + 1):
            changes[boundary] ^= {(segment.first_static, int(segment.distance == 0))}
    for start, stop in pairwise(sorted(changes)):
        active ^= changes[start]
        if len(active) == width:
            spans = [
                (
                    start * width,
                    stop * width - 1,
                    (stop - start) * sum(is_seed for _, is_seed in active),
                )
            ]
        else:
            cells = (
                (window * width + static_no, is_seed)
                for static_no, is_seed in active
                for window in range(start, stop)
            )
            spans = sorted((ordinal, ordinal, is_seed) for ordinal, is_seed in cells)
        for first, last, n_seeds in spans:
            if runs and runs[-1][1] + 1 == first:
                runs[-1] = runs[-1][0], last, runs[-1][2] + n_seeds
            else:
                runs.append((first, last, n_seeds))
    return runs
