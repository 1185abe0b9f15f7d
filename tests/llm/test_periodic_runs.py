"""Test periodic runs and maximal pairs against brute-force self-comparison at every offset. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewise.llm.maximal_pairs import find_tandem_pairs
from tablewise.llm.periodic_runs import collapse_runs
from tablewise.llm.reports import build_periodic_run_report
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    make_corpus_with_duplicates,
    words,
)
from tests.support import assert_rows_equal


@given(st.lists(st.integers(2, 6) | st.just(2), max_size=40), st.integers(1, 3))
def test_tandem_pairs_match_brute_force(tokens, min_length):
    text, expected = [0, *tokens, 1], []
    for first, second in combinations(range(1, len(text)), 2):
        length = next(
            n for n, (a, b) in enumerate(zip(text[first:], text[second:])) if a != b
        )
        if text[first - 1] != text[second - 1] and length >= max(
            second - first, min_length
        ):
            expected.append([first, second - first, length])
    assert sorted(find_tandem_pairs(np.array(text), min_length).tolist()) == expected


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_nested_and_overlapping_runs_match_brute_force(spark, min_words):
    rng, fibonacci = random.Random(0), ["a", "a b"]
    while len(fibonacci) < 13:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    listing = " ".join(f"item{i} is one more of the same things" for i in range(40))
    texts = [
        *make_corpus_with_duplicates(0).values(),
        *fibonacci,
        f"{listing} {listing} {listing[:200]}",
    ]
    texts += [
        " ".join([random_text(rng, 3), *[random_text(rng, n)] * repeats, "end"])
        for n in range(1, 14)
        for repeats in (2, 3)
    ]
    for doc_id, row in collect_by_id(
        collapse_runs(documents(spark, texts), min_words)
    ).items():
        expected = brute_force.runs(texts[doc_id], min_words)
        assert [tuple(run.values()) for run in row["runs"]] == expected
        assert words(row["text"]) == brute_force.collapsed_words(
            texts[doc_id], expected
        )
        assert row["n_words"] - row["n_dropped"] == len(words(row["text"]))


def test_collapse_preserves_surrounding_whitespace_and_document_boundaries(spark):
    texts = ["Title\n\n" + "la\t" * 12 + " end\n", "la " * 11, "la " * 11]
    collapsed = collapse_runs(
        documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert_rows_equal(
        collapsed.select("doc_id", "text"),
        [(0, "Title\n\nla\t end\n"), (1, texts[1]), (2, texts[2])],
    )


def test_collapses_very_long_runs_with_min_and_max_period(spark):
    half = " ".join(map(str, range(100_000)))
    rows = collect_by_id(
        collapse_runs(documents(spark, ["go " * 200_000, f"{half} {half}"]))
    )
    assert (rows[0]["runs"], rows[0]["text"]) == (
        [{"start": 0, "length": 200_000, "period": 1}],
        "go ",
    )
    assert (rows[1]["runs"], rows[1]["text"]) == (
        [{"start": 0, "length": 200_000, "period": 100_000}],
        half,
    )


def test_report_selects_first_longest_run_on_tie(spark):
    report = build_periodic_run_report(
        documents(spark, ["x " * 12 + "a b c " * 4 + "a b " + "y " * 14, None])
    )
    runs_digest = brute_force.hex_digest("0,12,1\n12,14,3\n26,14,1\n")
    empty_digest = brute_force.hex_digest("")
    expected_row = (
        0,
        3,
        12,
        14,
        3,
        4666,
        runs_digest,
        brute_force.hex_digest("x a b c y"),
    )
    assert_rows_equal(
        report,
        [expected_row, (1, 0, None, None, None, None, empty_digest, empty_digest)],
    )
