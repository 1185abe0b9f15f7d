"""Test winnowing-based contamination detection against an exhaustive n-gram search."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence

from tablewise.llm import decontamination
from tablewise.llm.decontamination import Winnowing, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    make_corpus_with_duplicates,
    words,
)
from tests.support import table

ITEM_SCHEMA = "item_id long, text string"


def test_matches_brute_force_across_item_lengths(spark, at_any_size):
    rng = random.Random(0)
    corpus = make_corpus_with_duplicates(0)
    long_texts = [words(text) for text in corpus.values() if len(words(text)) > 50]
    items = [
        (size, "--".join(rng.choice(long_texts)[size : 2 * size]).replace("a", "A"))
        for size in range(25)
    ]
    items += [
        (30, None),
        (31, "?!"),
        (None, "ONE"),
        (9, "Ünï"),
        (32, "σασ"),
        (33, items[20][1]),
        items[20],
    ]
    result_df = find_contamination(
        documents(spark, corpus), table(spark, ITEM_SCHEMA, items)
    )
    assert collect_by_id(result_df) == brute_force.contamination(corpus, items)


def test_detects_min_length_span_at_every_offset_and_flags_five_percent_overlap(spark):
    item = words(random_text(random.Random(1), 60))
    texts = [
        " ".join(["pad"] * (start % 3) + item[start : start + size])
        for start in range(48)
        for size in (12, 13)
    ]
    texts += [" ".join(item[:13] + ["pad"] * padding) for padding in (247, 248)]
    rows = collect_by_id(
        find_contamination(
            documents(spark, texts), table(spark, ITEM_SCHEMA, [(1, " ".join(item))])
        )
    )
    assert [rows[doc_id]["n_hit"] for doc_id in range(98)] == [0, 13] * 48 + [13, 13]
    assert [rows[doc_id]["contaminated"] for doc_id in (96, 97)] == [True, False]


def test_shared_prompt_joins_each_item_once_per_document(spark, monkeypatch):
    rng = random.Random(2)
    joined_dfs = []
    original_join = decontamination.enrich_join
    monkeypatch.setattr(
        decontamination,
        "enrich_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    prompt = random_text(rng, 32)
    items = [
        (item_id, f"{prompt} question{item_id} {random_text(rng, 8)}")
        for item_id in range(40)
    ]
    corpus = {doc_id: f"{random_text(rng, 20)} {prompt}" for doc_id in range(30)}
    result_df = find_contamination(
        documents(spark, corpus), table(spark, ITEM_SCHEMA, items)
    )
    assert collect_by_id(result_df) == brute_force.contamination(corpus, items)
    assert [df.count() for df in joined_dfs] == [30 * 40]


def test_empty_benchmark_has_no_matches(spark):
    corpus = {1: "some words", 2: None}
    result_df = find_contamination(
        documents(spark, corpus), table(spark, ITEM_SCHEMA, [])
    )
    assert collect_by_id(result_df) == brute_force.contamination(corpus, [])


def test_winnowing_has_expected_fingerprint_density(spark):
    tokens = sequence(lit(1), lit(7000)).cast("array<string>")
    assert spark.range(1).select(F.size(Winnowing(13).fingerprints(tokens))).first()[
        0
    ] == pytest.approx(2000, 0.05)
