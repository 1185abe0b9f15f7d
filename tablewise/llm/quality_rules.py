"""Rule-based quality filtering: compute metrics once per document, then apply policies to a bitmask of failed rules.

Changing a policy or running a rule ablation does not rescan the text. Only built-in Spark expressions are used, and
writing the rule results requires no shuffle.
"""

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    concat_ws,
    count,
    expr,
    get,
    getbit,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewise.llm.documents import (
    WORD_PATTERN,
    inclusive_range,
    let,
    sliding_reduce,
    select_text_columns,
    extract_words,
)

REPEAT_WINDOW = 8

# Failure conditions as SQL over the metric columns. A rule's position is its bit index, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "many_digits": "100 * n_digits > 20 * word_chars",
    "short_lines": "n_words < 4 * n_lines",
}

_CHARACTER_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": "[A-Z]",
    "n_digits": "[0-9]",
}
_MAX_RULES = 63


@dataclass(frozen=True)
class Policy:
    """A filter policy that keeps documents failing no ``fatal`` rule and at most ``tolerated`` of the ``warnings``."""

    version: int
    fatal: Collection[str]
    warnings: Collection[str] = ()
    tolerated: int = 0

    def keeps(self, failures: Column, rule_names: Sequence[str]) -> Column:
        """Check whether a ``failures`` bitmask passes this policy. ``rule_names`` must be in bit order."""
        n_warnings = bit_count(
            failures.bitwiseAND(_rule_bitmask(self.warnings, rule_names))
        )
        return (failures.bitwiseAND(_rule_bitmask(self.fatal, rule_names)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_windows"))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "shouting"),
    warnings=("repeated_lines", "odd_word_length", "many_digits", "short_lines"),
    tolerated=1,
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and count-based quality metrics for each row.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts words in 8-word windows that repeat within the text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        **{
            name: regexp_count(text, lit(pattern))
            for name, pattern in _CHARACTER_COUNT_PATTERNS.items()
        },
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    token_cols = {
        "words": extract_words(text),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    return (
        select_text_columns(docs)
        .withColumns(token_cols)
        .select(
            "doc_id",
            *[metric.cast("long").alias(name) for name, metric in metrics.items()],
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have none, so check hashes before building the window strings."""

    def window_at(start: Column) -> Column:
        return concat_ws(
            " ", *[get(words, start + offset) for offset in range(REPEAT_WINDOW)]
        )

    windows = transform(inclusive_range(0, size(words) - REPEAT_WINDOW), window_at)
    may_repeat = size(
        array_distinct(sliding_reduce(words, REPEAT_WINDOW, xxhash64))
    ) < size(words)
    return when(
        may_repeat, let(_repeated_window_starts(windows), _count_covered_words)
    ).otherwise(0)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the ascending start indices of repeated windows, found by sorting so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_repeated(entry: Column, index: Column) -> Column:
            prev_window = get(sorted_windows, index - 1)["window"]
            next_window = get(sorted_windows, index + 1)["window"]
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return sort_array(F.filter(sorted_windows, is_repeated)["start"])

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return let(sort_array(indexed), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda total, words: total + words)


def evaluate_rules(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Return each row's quality metrics and a ``failures`` bitmask with one bit set per failed rule.

    Rule names are stored in that column's metadata, which is preserved in Parquet. Every row is evaluated independently
    and in full, including duplicates and null IDs. Null text is treated as empty and fails ``too_few_words``. A rule
    passes if its condition evaluates to null. Other columns are ignored, and empty input produces empty output.
    """
    if len(rules) > _MAX_RULES:
        raise ValueError(f"A ledger holds at most {_MAX_RULES} rules.")
    bits = [
        when(expr(condition), 1 << bit).otherwise(0)
        for bit, condition in enumerate(rules.values())
    ]
    failures = reduce(operator.add, bits, lit(0).cast("long"))
    return compute_quality_metrics(docs).select(
        "*", failures.alias("failures", metadata={"rules": list(rules)})
    )


def write_rule_results(
    docs: DataFrame, path: str, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Write the output of ``evaluate_rules`` to a new Parquet directory and return a DataFrame that reads from it."""
    evaluate_rules(docs, rules).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def passes_policy(rule_results: DataFrame, policy: Policy) -> Column:
    """Return a boolean column indicating whether each row of ``rule_results`` passes the policy."""
    return policy.keeps(col("failures"), _get_rule_names(rule_results))


def apply_policy(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to the rule results."""
    return rule_results.withColumns(
        {
            "kept": passes_policy(rule_results, policy),
            "policy_version": lit(policy.version),
        }
    )


def compute_ablations(
    rule_results: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """For each rule, count its failures and the documents and words recovered by removing it from the policy.

    ``implies`` lists the other rules that fail whenever this one does. Documents are pre-aggregated by failure bitmask.
    """
    rule_names = _get_rule_names(rule_results)
    failures = col("failures")
    rule_mask = expr("shiftleft(1L, bit)")
    fails_rule = failures.bitwiseAND(rule_mask) != 0
    is_recovered = policy.keeps(
        failures.bitwiseAND(bitwise_not(rule_mask)), rule_names
    ) & ~policy.keeps(failures, rule_names)
    implied_rules = F.filter(
        lit(rule_names),
        lambda _, bit: (getbit("implies", bit) == 1) & (bit != col("bit")),
    )
    return (
        rule_results.groupBy("failures")
        .agg(count("*").alias("n_documents"), F.sum("n_words").alias("n_words"))
        .select("*", posexplode(lit(rule_names)).alias("bit", "rule"))
        .groupBy("bit", "rule")
        .agg(
            F.sum(when(fails_rule, col("n_documents")).otherwise(0)).alias("n_failed"),
            F.sum(when(is_recovered, col("n_documents")).otherwise(0)).alias(
                "documents_regained"
            ),
            F.sum(when(is_recovered, col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            bit_and(when(fails_rule, failures)).alias("implies"),
        )
        .withColumn("implies", implied_rules)
    )


def _get_rule_names(rule_results: DataFrame) -> list[str]:
    return rule_results.schema["failures"].metadata["rules"]


def _rule_bitmask(selected_rules: Collection[str], rule_names: Sequence[str]) -> int:
    if unknown := set(selected_rules) - set(rule_names):
        raise ValueError(f"The ledger was written without the rules {sorted(unknown)}.")
    return sum(
        1 << bit for bit, rule in enumerate(rule_names) if rule in selected_rules
    )
