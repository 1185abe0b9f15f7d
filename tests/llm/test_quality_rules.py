"""Test quality metrics against brute force, and policies and ablations on the rule failure bitmask."""

import random

import pytest

from tablewise.llm import reports
from tablewise.llm.quality_rules import (
    BASE_POLICY,
    Policy,
    compute_ablations,
    apply_policy,
    compute_quality_metrics,
    evaluate_rules,
    write_rule_results,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    make_corpus_with_duplicates,
    words,
)
from tests.support import assert_rows_equal


def test_quality_metrics_match_brute_force(spark):
    corpus = make_corpus_with_duplicates(0)
    for doc_id, row in collect_by_id(
        compute_quality_metrics(documents(spark, corpus))
    ).items():
        expected = brute_force.text_metrics(corpus[doc_id])
        assert {name: row[name] for name in expected} == expected


def plain_failures(text):
    text, metrics = text or "", brute_force.text_metrics(text)
    n_words = metrics["n_words"]
    n_chars = metrics["word_chars"]
    n_lines = sum(bool(words(line)) for line in text.split("\n"))
    return [
        n_words < 20,
        10 * metrics["n_repeat_words"] > 3 * n_words,
        4 * metrics["n_symbols"] > n_words,
        5 * sum("A" <= character <= "Z" for character in text) > 2 * n_chars,
        10 * metrics["n_dup_lines"] > 3 * n_lines,
        not 3 * n_words <= n_chars <= 10 * n_words,
        5 * sum("0" <= character <= "9" for character in text) > n_chars,
        n_words < 4 * n_lines,
    ]


def test_failure_bits_verdicts_and_ablations_match_reference_rules(spark, tmp_path):
    def passes_policy(flags, ignored_bit=None):
        active_failures = [
            failed and bit != ignored_bit for bit, failed in enumerate(flags)
        ]
        return not any(active_failures[:4]) and sum(active_failures[4:]) <= 1

    clean = random_text(random.Random(1), 100)
    texts = [
        *make_corpus_with_duplicates(1).values(),
        clean.upper(),
        *(clean.replace(" ", sep) for sep in (" # ", "1234\n")),
    ]
    failures = list(map(plain_failures, texts))
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    verdicts = [
        (
            n,
            sum(failed << bit for bit, failed in enumerate(flags)),
            passes_policy(flags),
        )
        for n, flags in enumerate(failures)
    ]
    assert_rows_equal(
        reports.quality_rule_verdicts(spark, str(tmp_path)).select(
            "doc_id", "failures", "kept"
        ),
        verdicts,
    )
    n_failed = list(map(sum, zip(*failures)))
    expected = [
        (
            bit,
            n,
            sum(passes_policy(flags, bit) > passes_policy(flags) for flags in failures),
        )
        for bit, n in enumerate(n_failed)
    ]
    ablations = reports.quality_rule_ablations(spark, str(tmp_path))
    assert_rows_equal(
        ablations.select("bit", "n_failed", "documents_regained"), expected
    )
    assert all(n_failed)


def test_persisted_rule_results_are_reusable_across_policies(spark, tmp_path):
    clean = random_text(random.Random(0), 100)
    texts = [
        clean,
        "too short",
        "again " * 50,
        clean.upper(),
        clean.replace(" ", "\n"),
        clean.replace(" ", "1234\n"),
    ]
    rule_results = write_rule_results(documents(spark, texts), str(tmp_path / "ledger"))
    assert_rows_equal(
        apply_policy(rule_results).filter("kept").select("doc_id", "policy_version"),
        [(0, 2), (4, 2)],
    )
    assert_rows_equal(
        apply_policy(rule_results, BASE_POLICY).filter("NOT kept").select("doc_id"),
        [(1,), (2,)],
    )
    with pytest.raises(ValueError, match="newer_rule"):
        apply_policy(rule_results, Policy(3, fatal=["newer_rule"]))


def test_ablations_count_documents_rejected_by_only_one_rule(spark):
    rules = {
        "short": "n_words < 3",
        "tiny": "n_words < 2",
        "symbols": "n_symbols > 0",
        "never": "NULL > 0",
    }
    rule_results = evaluate_rules(
        documents(spark, ["a", "a b", "a b", "a #", "a b #", "a b c"]), rules
    )
    failed_rules = [
        (0, "short", 4, 2, 4, []),
        (1, "tiny", 1, 0, 0, ["short"]),
        (2, "symbols", 2, 1, 3, []),
    ]
    assert_rows_equal(
        compute_ablations(rule_results, Policy(1, fatal=rules)),
        [*failed_rules, (3, "never", 0, 0, 0, [])],
    )
