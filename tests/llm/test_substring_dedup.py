"""Test De Bruijn graph compaction, and check substring deduplication against brute force."""

import random
import re

import pytest

from tablewise.datasets import load
from tablewise.llm.substring_dedup import (
    cut_repeated_passages,
    remove_repeated_passages,
    find_repeated_passages,
)
from tablewise.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    make_corpus_with_duplicates,
    words,
)
from tests.support import assert_rows_equal, physical_plan


@pytest.mark.parametrize("window", [13, 5, 2])
def test_substring_dedup_matches_brute_force(spark, window):
    corpus = make_corpus_with_duplicates(window, size=300)
    rows = collect_by_id(remove_repeated_passages(documents(spark, corpus), window))
    for doc_id, removed in brute_force.repeated_words(corpus, window).items():
        row, text = rows[doc_id], corpus[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words(text)), len(removed))
        assert row["removed"] == brute_force.spans(removed)
        assert words(row["text"]) == brute_force.remaining_words(text, removed)
        assert removed or row["text"] == (text or "")


def test_compacted_path_splits_only_at_branch_points(spark):
    passage = words(random_text(random.Random(0), 500))
    texts = [["first", *passage, "end"], ["a", "second", *passage], passage[:200]]
    paths = find_repeated_passages(documents(spark, map(" ".join, texts)))
    assert_rows_equal(
        paths, [(1, 2, 202, 0, 1), (1, 190, 502, 0, 189), (2, 0, 200, 0, 1)]
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = collect_by_id(
        remove_repeated_passages(
            documents(spark, ["a b c", "  x\t\ty\na  b\nc\nz\n", "w a b c\n"]), window=3
        )
    )
    assert [rows[doc_id]["text"] for doc_id in range(3)] == [
        "a b c",
        "  x\t\ty\nz\n",
        "w ",
    ]


@pytest.mark.parametrize("operator", [cut_repeated_passages, remove_repeated_bytes])
def test_texts_are_shuffled_only_once(spark, small_data_dir, operator):
    result = operator(load(spark, small_data_dir, "documents"))
    result.collect()
    assert (
        len(
            re.findall(
                "FileScan", physical_plan(result).partition("== Initial Plan ==")[0]
            )
        )
        == 1
    )


def test_deduplicates_passage_with_many_branch_points(spark):
    rng = random.Random(5)
    passage = words(random_text(rng, 60))
    corpus = {
        n: " ".join(
            [str(n), *passage[rng.randrange(25) : rng.randrange(35, 61)], str(-n)]
        )
        for n in range(3000)
    }
    expected = [
        (doc_id, len(removed))
        for doc_id, removed in brute_force.repeated_words(corpus, 13).items()
    ]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, corpus)).select(
            "doc_id", "n_removed"
        ),
        expected,
    )
