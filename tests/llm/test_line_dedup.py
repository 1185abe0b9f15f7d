"""Test the perfect hash, line index and both probe strategies against a dict-based reference, using synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tablewise.llm.line_dedup import drop_repeated_lines
from tablewise.llm.line_index import (
    SHARD_ARRAYS,
    Shard,
    hash_lines,
    read_line_index,
    write_line_index,
)
from tablewise.llm.perfect_hash import PerfectHash
from tests.llm import brute_force
from tests.llm.corpora import documents, make_corpus_with_duplicates
from tests.support import assert_rows_equal

# Lines that may or may not match after normalization, including some near the minimum length in code points.
VARIANTS = [
    "Accept all cookies",
    " accept ALL cookies\r",
    "accept all  cookies",
    "\xa0accept all cookies",
]
VARIANTS += ["é" * 9, "é" * 10, "É" * 10, "  123456789  ", "", "\x0b0123456789\x0c"]


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * perfect_hash.words.nbytes <= 3.2 * size + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("min_documents", [2, 300])
def test_line_deduplication_matches_brute_force(
    spark, tmp_path, at_any_size, min_documents
):
    rng = random.Random(0)
    corpus = make_corpus_with_duplicates(0)
    corpus |= {
        1000 + i: "\n".join(rng.choices(VARIANTS, k=rng.randrange(1, 9)))
        for i in range(700)
    }
    index = write_line_index(
        documents(spark, corpus), str(tmp_path / "index"), lines_per_shard=5
    )
    deduplicated_df = drop_repeated_lines(
        documents(spark, corpus), index, min_documents, probes_per_lane=100
    )
    expected = brute_force.deduplicate_lines(corpus, min_documents)
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_rows_equal(deduplicated_df, expected)


def test_saved_index_deduplicates_new_documents_and_keeps_unindexed_lines(
    spark, tmp_path, at_any_size
):
    write_line_index(
        documents(spark, ["menu\nonly here", "MENU", "ad\nad"]),
        str(tmp_path / "index"),
        min_characters=2,
    )
    unindexed_text = "\n".join(f"new line {i}" for i in range(3000))
    new_docs_df = documents(spark, {7: f"menu\nad\n{unindexed_text}\nonly here"})
    deduplicated_df = drop_repeated_lines(
        new_docs_df, read_line_index(spark, str(tmp_path / "index"))
    )
    assert_rows_equal(
        deduplicated_df, [(7, 3003, 1, f"ad\n{unindexed_text}\nonly here")]
    )


def test_index_stores_counts_in_under_six_bytes_per_line(spark, tmp_path):
    lines = [f"line number {i}" for i in range(40_000)]
    docs_df = documents(spark, {5: "\n".join(lines), 3: "\n".join(lines[:100])})
    shards = (
        write_line_index(docs_df, str(tmp_path / "index")).shards.toArrow().to_pylist()
    )
    keys = hash_lines(pa.array(lines), 10).keys
    counts, min_doc_ids = np.sum([Shard(row).probe(keys) for row in shards], axis=0)
    assert counts.tolist() == [2] * 100 + [1] * 39_900 and set(min_doc_ids[:100]) == {3}
    assert sum(len(row[name]) for row in shards for name in SHARD_ARRAYS) < 6 * len(
        lines
    )
