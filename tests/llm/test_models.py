"""Test forward-backward against path enumeration, and the HMM and CRF on held-out texts. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tablewise.llm import quality_classifier
from tablewise.llm.arrays import sizes_to_offsets, string_hashes
from tablewise.llm.chains import LinearChains
from tablewise.llm.hidden_markov import init_transition_counts, init_emission_shares
from tablewise.llm.language_model import ModelConfig, score_with_language_model
from tablewise.llm.line_features import extract_line_features
from tablewise.llm.quality_classifier import fit_line_crf, label_lines, score_documents
from tablewise.session import overridden
from tests.conftest import LARGE_DATA_SETTINGS
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    make_corpus_with_duplicates,
    words,
)
from tests.support import table


def brute_force_posteriors(initial, transitions, evidence):
    """Enumerate all state paths to compute one sequence's partition function, marginals and expected transitions."""
    total = 0
    marginals = np.zeros_like(evidence)
    transition_counts = np.zeros_like(transitions)
    for path in product(range(len(initial)), repeat=len(evidence)):
        steps = np.arange(len(path))
        weight = (
            initial[path[0]]
            * evidence[steps, path].prod()
            * math.prod(map(transitions.item, pairwise(path)))
        )
        total += weight
        marginals[steps, path] += weight
        for transition in pairwise(path):
            transition_counts[transition] += weight
    return total, marginals / total, transition_counts / total


@pytest.mark.parametrize("stretch", [None, 1, 2, 3])
def test_forward_backward_matches_path_enumeration(stretch):
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets([2, 0, 5, 1, 7, 3])
    initial = rng.random(3)
    transitions = rng.random((3, 3))
    evidence = rng.random((offsets[-1], 3))
    posterior = LinearChains(offsets, stretch).posterior(initial, transitions, evidence)
    sequences = [evidence[start:end] for start, end in pairwise(offsets) if start < end]
    totals, marginals, transition_counts = zip(
        *[brute_force_posteriors(initial, transitions, seq) for seq in sequences]
    )
    assert posterior.log_totals == pytest.approx(np.insert(np.log(totals), 1, 0))
    assert posterior.marginals == pytest.approx(np.vstack(marginals))
    assert posterior.transitions == pytest.approx(sum(transition_counts))


def test_long_sequence_uses_few_steps_and_matches_reference():
    rng, size = np.random.default_rng(1), 20_000
    model = (
        rng.dirichlet([1] * 4),
        rng.dirichlet([1] * 4, 4),
        1e-9 * rng.random((size, 4)) ** 4,
    )
    chains = LinearChains(sizes_to_offsets([size]))
    posterior, (log_total, marginals, transition_counts) = chains.posterior(
        *model
    ), brute_force.forward_backward(*model)
    assert len(chains._abreast.steps) <= size / 100
    assert (
        posterior.log_totals[0]
        == pytest.approx(log_total)
        == chains.log_totals(*model)[0]
    )
    assert np.allclose(posterior.marginals, marginals) and np.allclose(
        posterior.transitions, transition_counts
    )


def reference_baum_welch(corpus, train_ids, config):
    """Fit a reference HMM and return the log10 probability of each text and the vocabulary size.

    The emission matrix has one row per training token, plus a final row for unknown tokens.
    """
    tokens = {
        doc_id: [*words(brute_force.ascii_lower(text)), ""]
        for doc_id, text in corpus.items()
    }
    token_counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    vocab = {token: i for i, token in enumerate(token_counts)}
    counts = np.array([*token_counts.values(), 0])[:, None]
    token_ids = {
        doc_id: [vocab.get(token, -1) for token in doc_tokens]
        for doc_id, doc_tokens in tokens.items()
    }
    emission_counts = counts * init_emission_shares(
        string_hashes(pa.array([*token_counts, ""])), config.states, config.seed
    )
    transition_counts = init_transition_counts(config.states)
    for _ in range(config.passes + 1):
        probs = (transition_counts + 0.01) / (transition_counts + 0.01).sum(
            axis=1, keepdims=True
        )
        emissions = (
            0.99 * counts.sum() * emission_counts / emission_counts.sum(axis=0)
            + 0.01 * counts
            + 0.5
        )
        emissions /= emissions.sum(axis=0)
        posteriors = {
            n: brute_force.forward_backward(probs[0], probs[1:], emissions[ids])
            for n, ids in token_ids.items()
        }
        emission_counts = np.zeros_like(emission_counts)
        transition_counts = sum(
            np.vstack([posteriors[n][1][0], posteriors[n][2]]) for n in train_ids
        )
        for doc_id in train_ids:
            np.add.at(emission_counts, token_ids[doc_id], posteriors[doc_id][1])
    return {
        doc_id: log_total / np.log(10)
        for doc_id, (log_total, _, _) in posteriors.items()
    }, len(token_counts)


@pytest.mark.parametrize("sizes", [{}, {"block_tokens": 500, "shard_tokens": 40}])
def test_scores_match_reference_baum_welch(spark, sizes):
    rng, corpus, config = (
        random.Random(0),
        make_corpus_with_duplicates(2),
        ModelConfig(states=3, passes=2, seed=4, **sizes),
    )
    corpus |= {
        doc_id: f"{random_text(rng, 700, 40_000)} {'=' * 90}"
        for doc_id in (-1000, *range(1000, 1008))
    }
    train_ids = [doc_id for doc_id in corpus if doc_id > 0]
    with overridden(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "3" if sizes else "10000"},
    ):
        rows = collect_by_id(
            score_with_language_model(
                documents(spark, corpus), col("doc_id") > 0, config
            )
        )
    expected, vocab_size = reference_baum_welch(corpus, train_ids, config)
    assert vocab_size > 5000
    assert {doc_id: row["score"] for doc_id, row in rows.items()} == pytest.approx(
        expected, rel=1e-6
    )
    for doc_id, unigram_metrics in brute_force.unigram_scores(
        corpus, train_ids
    ).items():
        assert {name: rows[doc_id][name] for name in unigram_metrics} == pytest.approx(
            unigram_metrics, rel=1e-9
        )


def test_next_token_probabilities_sum_to_one(spark):
    texts = ["a a a b b c", "a D", "", "a", "b", "c", "d", "unknown"]
    config = ModelConfig(states=1, passes=1)
    rows = collect_by_id(
        score_with_language_model(documents(spark, texts), col("doc_id") < 2, config)
    )
    eos_prob, *word_and_eos_probs = (
        10 ** rows[doc_id]["score"] for doc_id in range(2, len(texts))
    )
    assert eos_prob + sum(word_and_eos_probs) / eos_prob == pytest.approx(1)


def test_hidden_states_learn_word_cooccurrence(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(letters, k=60))
        for letters in ["abcd", "wxyz"] * 41 + ["abcdwxyz"]
    ]
    rows = collect_by_id(
        score_with_language_model(documents(spark, texts), col("doc_id") < 80)
    )
    gains = [
        rows[doc_id]["score"] - rows[doc_id]["base_score"] for doc_id in (80, 81, 82)
    ]
    assert min(gains[:2]) > 10 and gains[2] < 0


def corrupt_text(rng, text):
    corrupt_word = rng.choice(
        [
            lambda word: word.upper() + "!!",
            lambda word: f"{word} |",
            lambda word: f"{word} " * 9,
        ]
    )
    return "\n".join(
        " ".join(map(corrupt_word, words(line))) for line in text.split("\n")
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(0)
    return [
        (
            (random_text(rng, 150), 1)
            if i % 4
            else (corrupt_text(rng, random_text(rng, 150)), 0)
        )
        for i in range(300)
    ]


@pytest.fixture(scope="module")
def field(spark, labelled):
    train_labels = [(doc_id, label) for doc_id, (_, label) in enumerate(labelled[:200])]
    labels = table(
        spark,
        "doc_id long, quality int",
        [*train_labels, (0, 1), (1, None), (None, 0), (9999, 0)],
    )
    return fit_line_crf(
        documents(spark, [text for text, _ in labelled]), labels, sample_documents=150
    )


def test_classifies_held_out_documents(spark, labelled, field):
    rows = collect_by_id(
        score_documents(documents(spark, [text for text, _ in labelled[200:]]), field)
    )
    assert (
        np.mean(
            [
                (rows[n]["score"] >= 0.3) == label
                for n, (_, label) in enumerate(labelled[200:])
            ]
        )
        >= 0.98
    )


def test_lines_are_labelled_individually_and_weighted_by_length(spark, field):
    rng = random.Random(1)
    lines = [random_text(rng, size).replace("\n", " ") for size in (40, 60, 30, 30, 50)]
    lines[2:4] = [
        " ".join(word.upper() + "!!" for word in words(line)) for line in lines[2:4]
    ]
    docs = documents(spark, ["\n\n".join(lines)])
    labels = label_lines(docs, field).orderBy("start").collect()
    assert [line.is_good for line in labels] == [True, True, False, False, True]
    expected = np.average(
        [line.chance for line in labels], weights=[len(line.encode()) for line in lines]
    )
    assert score_documents(docs, field).first().score == pytest.approx(expected)


def test_non_blank_text_gets_neutral_score_without_labels(spark):
    docs = documents(spark, ["some words", None, " \n"])
    rows = collect_by_id(
        score_documents(
            docs, fit_line_crf(docs, table(spark, "doc_id long, quality int", []))
        )
    )
    assert [rows[doc_id]["score"] for doc_id in range(3)] == [0.5, 0, 0]


def test_line_features_match_brute_force():
    texts = [text or "" for text in make_corpus_with_duplicates(3).values()] + [
        "WOW!! 100% $$$\n no no no\r\nno  no no"
    ]
    expected = [
        features for text in texts for features in brute_force.line_features(text)
    ]
    assert np.allclose(extract_line_features(pa.array(texts)).features, expected)


def test_fit_maximizes_regularized_likelihood_over_all_lines(spark):
    rng = random.Random(2)
    lines = [
        random_text(rng, rng.randrange(1, 30)).replace("\n", " ") for _ in range(200)
    ]
    text = "\n".join(
        corrupt_text(rng, line) if i % 3 else line for i, line in enumerate(lines)
    )
    crf = fit_line_crf(
        documents(spark, [text]), table(spark, "doc_id long, quality int", [(0, 1)])
    )
    padded = np.pad(
        np.column_stack([np.ones(200), brute_force.line_features(text)]),
        [(1, 1), (0, 0)],
    )
    inputs = np.hstack([padded[1:-1], padded[:-2], padded[2:]])
    fitted = np.append(crf.weights, crf.transitions)

    def loss(params, features):
        log_odds = features @ params[:-4]
        transitions = np.exp(params[-4:].reshape(2, 2))
        potentials = np.column_stack([np.ones(len(features)), np.exp(log_odds)])
        gold_score = log_odds.sum() + (len(features) - 1) * params[-1]
        return (
            brute_force.forward_backward(np.ones(2), transitions, potentials)[0]
            - gold_score
            + params @ params / 40
        )

    def max_abs_gradient(features):
        deltas = 1e-5 * np.eye(len(fitted))
        return max(
            abs(loss(fitted + delta, features) - loss(fitted - delta, features)) / 2e-5
            for delta in deltas
        )

    assert max_abs_gradient(inputs) < 2e-3 < max_abs_gradient(inputs[:150])


def test_first_middle_and_last_lines_of_long_document_affect_fit(spark):
    lines = [f"this is line {n}." for n in range(200)]
    labels = table(spark, "doc_id long, quality int", [(0, 1)])
    texts = [
        "\n".join([*lines[:i], "BUY NOW!!!", *lines[i + 1 :]][:200])
        for i in (0, 100, 199, 200)
    ]
    *perturbed, baseline = (
        fit_line_crf(documents(spark, [text]), labels).weights for text in texts
    )
    assert all(np.abs(weights - baseline).max() > 1e-3 for weights in perturbed)


def test_distributed_gradient_aggregation_matches_local_fit(
    spark, labelled, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "_MAX_STEPS", 3)
    docs = documents(spark, [None, *(text for text, _ in labelled[1:20])])
    labels = table(
        spark,
        "doc_id long, quality int",
        [(n, label) for n, (_, label) in enumerate(labelled[:20])],
    )
    with overridden(spark, LARGE_DATA_SETTINGS):
        distributed_crf = fit_line_crf(docs, labels)
    assert distributed_crf.weights.any() and distributed_crf.weights == pytest.approx(
        fit_line_crf(docs, labels).weights
    )
