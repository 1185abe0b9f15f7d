"""Test the similarity join and connected components by brute force, and Bayesian pruning by numerical integration."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tablewise.llm import jaccard_join
from tablewise.llm.components import connected_components
from tablewise.llm.documents import select_text_columns as corpus_texts
from tablewise.llm.families import assign_candidate_groups
from tablewise.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tablewise.llm.minhash import MinHashConfig, filter_candidate_pairs
from tablewise.session import checkpoint
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    make_corpus_with_duplicates,
    words,
)
from tests.support import assert_rows_equal, table


def number_sequence_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_clusters_and_degrees_match_brute_force(spark, at_any_size):
    rng, corpus = random.Random(0), make_corpus_with_duplicates(0)
    original = random_text(rng, 120)
    corpus |= {1000 + i: replace_random_words(rng, original, i % 4) for i in range(100)}
    rows = collect_by_id(
        cluster_near_duplicates(documents(spark, corpus), block_documents=16)
    )
    assert {
        doc_id: (row["class_id"], row["n_links"]) for doc_id, row in rows.items()
    } == brute_force.classes(corpus)
    assert all(
        words(corpus[doc_id]) == words(corpus[row["representative"]])
        for doc_id, row in rows.items()
    )


@pytest.mark.parametrize("counts_links", [True, False])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, counts_links
):
    rng = random.Random(1)
    tile_inputs = []
    in_tiles = jaccard_join._in_tiles
    original = random_text(rng, 200)
    texts = [
        original[: len(original) * 3 // 4],
        *(replace_random_words(rng, original, 1) for _ in range(300)),
        original,
    ]
    monkeypatch.setattr(
        jaccard_join,
        "_in_tiles",
        lambda df, *args: tile_inputs.append(df) or in_tiles(df, *args),
    )
    expected = brute_force.classes(dict(enumerate(texts)))
    if counts_links:
        clusters_df = cluster_near_duplicates(
            documents(spark, texts), block_documents=8
        ).drop("representative")
        assert_rows_equal(
            clusters_df, [(doc_id, *values) for doc_id, values in expected.items()]
        )
    else:
        assert_rows_equal(
            drop_near_duplicates(documents(spark, texts), block_documents=8).select(
                "doc_id"
            ),
            [(0,), (1,)],
        )
    assert max(df.count() for df in tile_inputs) < MinHashConfig().bands * len(texts)


@pytest.mark.parametrize("own_words", [15, 26])
def test_skips_template_only_pairs_but_matches_near_duplicates(
    spark, monkeypatch, own_words
):
    rng = random.Random(2)
    tile_inputs = []
    in_tiles = jaccard_join._in_tiles
    monkeypatch.setattr(
        jaccard_join,
        "_in_tiles",
        lambda df, *args: tile_inputs.append(df) or in_tiles(df, *args),
    )
    template = random_text(rng, 104)
    pages = [
        f"{template} {number_sequence_text(100 * page, 100 * page + own_words)}"
        for page in range(160)
    ]
    texts = pages + [
        f"{page} and {'so ' * (i % 9)}on" for i, page in enumerate(pages[:16])
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), block_documents=4
    ).drop("representative")
    assert_rows_equal(
        clusters_df,
        [
            (n, *values)
            for n, values in brute_force.classes(dict(enumerate(texts))).items()
        ],
    )
    assert (
        max(df.count() for df in tile_inputs) < MinHashConfig().bands * len(texts) / 3
    )


def test_similar_pairs_share_a_candidate_group(spark, as_if_large):
    corpus = make_corpus_with_duplicates(4) | {
        1000 + size: number_sequence_text(0, size) for size in (84, 104, 129)
    }
    group_by_doc = dict(
        assign_candidate_groups(
            corpus_texts(documents(spark, corpus)), MinHashConfig(), checkpoint
        ).collect()
    )
    assert all(
        group_by_doc[left] == group_by_doc[right]
        for left, right in brute_force.similar(corpus)
    )
    assert len(set(group_by_doc.values())) > 10


def test_threshold_is_inclusive_and_exact_duplicates_are_not_expanded(spark):
    texts = [
        number_sequence_text(0, 104),
        number_sequence_text(0, 84),
        number_sequence_text(21, 104),
        number_sequence_text(0, 104),
    ]
    texts += [number_sequence_text(1000, 21_004), number_sequence_text(1000, 19_004)]
    assert_rows_equal(
        find_similar_pairs(documents(spark, texts)), [(0, 1, 0.8), (4, 5, 0.9)]
    )


def test_pair_is_pruned_exactly_when_posterior_is_below_tolerance():
    config = MinHashConfig(tolerance=1e-3)
    similarity = np.linspace(0, 1, 200_001)
    for n_hashes, min_matches in config.matches_needed().items():
        densities = [
            similarity**k * (1 - similarity) ** (n_hashes - k)
            for k in (min_matches - 1, min_matches)
        ]
        p_pruned, p_retained = (
            density[similarity >= 0.8].sum() / density.sum() for density in densities
        )
        assert p_pruned < 1e-3 <= p_retained


@pytest.mark.parametrize(("shared", "survivors"), [(80, 2000), (40, 0)])
def test_signature_matches_are_binomial_and_dissimilar_pairs_are_pruned(
    shared, survivors
):
    config = MinHashConfig()
    left = np.arange(0, 4000, 2)
    texts = [
        number_sequence_text(200 * pair, 200 * pair + size + 4)
        for pair in range(2000)
        for size in (100, shared)
    ]
    signatures = config.signatures(*config.shingle_hashes(pa.array(texts)))
    matches = (signatures[left] == signatures[left + 1]).sum(axis=1)
    p_match = shared / 100
    assert matches.mean() == pytest.approx(200 * p_match, rel=0.01)
    assert matches.var() == pytest.approx(200 * p_match * (1 - p_match), rel=0.15)
    assert (
        len(
            filter_candidate_pairs(signatures, left, left + 1, config.matches_needed())[
                0
            ]
        )
        == survivors
    )


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    edges = [
        *((node, node + 1) for node in range(60)),
        *((150, leaf) for leaf in range(100, 120)),
        (-7, -7),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        connected_components(table(spark, "node long, other long", edges)),
        expected.items(),
    )
