"""Test suffix sorting against ``sorted``, and byte-level deduplication against brute force."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from tablewise.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets
from tablewise.llm.suffix_dedup import remove_repeated_bytes
from tablewise.llm.suffix_sort import Suffixes, merge_sort
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    make_corpus_with_duplicates,
)


def test_merge_sort_is_stable_within_each_group():
    offsets = sizes_to_offsets([1, 2, 3, 7, 64, 65, 300])
    values = np.random.default_rng(0).integers(0, 20, offsets[-1])
    expected = [
        index
        for start, end in pairwise(offsets)
        for index in sorted(range(start, end), key=values.__getitem__)
    ]
    assert (
        merge_sort(offsets, lambda left, right: values[left] < values[right]).tolist()
        == expected
    )


# With base 1, the hash is just the sum of the bytes, so any two anagrams collide.
@pytest.mark.parametrize("base", [GOLDEN_GAMMA, 1], ids=["sound", "colliding"])
def test_suffix_sort_handles_hash_collisions(base):
    text = bytes(random.Random(1).choices(b"\x00ab", k=400))
    suffixes = [text[start : start + 12] for start in range(len(text) + 1)]
    rows = np.array([list(suffix.ljust(13, b"a")) for suffix in suffixes], np.uint8)
    order, lcp = Suffixes(
        rows, np.array([len(suffix) for suffix in suffixes]), base
    ).sort(np.array([0, 150, 401]))
    expected = sorted(suffixes[:150]) + sorted(suffixes[150:])
    assert [suffixes[index] for index in order] == expected
    expected_lcp = [-1, *(len(commonprefix(pair)) for pair in pairwise(expected))]
    assert lcp.tolist() == [*expected_lcp[:150], -1, *expected_lcp[151:]]


@pytest.mark.parametrize(
    ("min_bytes", "hot_occurrences"), [(100, 20_000), (100, 3), (7, 50), (1, 20_000)]
)
def test_suffix_dedup_matches_brute_force(spark, min_bytes, hot_occurrences):
    corpus = make_corpus_with_duplicates(min_bytes + hot_occurrences)
    result = remove_repeated_bytes(documents(spark, corpus), min_bytes, hot_occurrences)
    assert collect_by_id(result) == brute_force.repeated_bytes(corpus, min_bytes)


def test_repeats_may_overlap_but_do_not_cross_documents(spark):
    result = collect_by_id(
        remove_repeated_bytes(
            documents(spark, ["aaaaaa", "xy", "zw", "xyzw", "-aaaa-"]), min_bytes=4
        )
    )
    assert [result[doc_id]["kept"] for doc_id in range(5)] == [
        b"a",
        b"xy",
        b"zw",
        b"xyzw",
        b"--",
    ]


def test_deduplicates_passage_whose_occurrences_exceed_one_sort_batch(spark):
    rng = random.Random(3)
    passage = random_text(rng, 16)
    corpus = {
        doc_id: f"{rng.randrange(3000)}{passage}{rng.randrange(3000)}"
        for doc_id in range(9000)
    }
    assert collect_by_id(
        remove_repeated_bytes(documents(spark, corpus))
    ) == brute_force.repeated_bytes(corpus, 100)
