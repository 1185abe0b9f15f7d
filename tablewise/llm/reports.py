"""Predefined jobs that each apply one operator to the full ``documents`` table and report one row per document.

Large outputs, such as texts and token ids, are reported as digests so that two runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tablewise.datasets import load, load_tables
from tablewise.llm.bpe import encode_documents
from tablewise.llm.decontamination import find_contamination
from tablewise.llm.documents import in_fold, select_text_columns, extract_words
from tablewise.llm.jaccard_join import cluster_near_duplicates
from tablewise.llm.language_model import score_with_language_model
from tablewise.llm.line_dedup import drop_repeated_lines
from tablewise.llm.merkle import FAN_OUT, Manifest, read_manifest, write_manifest
from tablewise.llm.periodic_runs import MIN_RUN_WORDS, collapse_runs
from tablewise.llm.quality_classifier import MIN_SCORE, fit_line_crf, score_documents
from tablewise.llm.quality_rules import (
    BASE_POLICY,
    compute_ablations,
    apply_policy,
    passes_policy,
    write_rule_results,
)
from tablewise.llm.sharding import assign_shards, build_balanced_tree, compute_placement
from tablewise.llm.substring_dedup import remove_repeated_passages
from tablewise.llm.suffix_dedup import remove_repeated_bytes
from tablewise.llm.token_files import read_token_files, write_token_files
from tablewise.session import scratch_path

END_ID = 2
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
# Folds held out from training so that the two models can be evaluated on them.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1

_PACKED_TOKEN_COUNT_EXPR = "length(ids) div 4 AS n_tokens"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier, and report removal counts and a digest per document."""
    return remove_repeated_bytes(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in an earlier document, and report word counts and a digest per document."""
    return remove_repeated_passages(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(extract_words("text"), " "), 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(load(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labels outside its test fold, and score every document."""
    docs, labels = load_tables(spark, data_dir, "documents", "labels")
    held_out = in_fold(CLASSIFIER_TEST_FOLD)
    return score_documents(docs, fit_line_crf(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model on the documents outside its test fold, and score every document."""
    scores = score_with_language_model(
        load(spark, data_dir, "documents"), ~in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )
    return scores.withColumn("trains", ~col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token files, read them back, and report each document's offset and checksum."""
    output_dir = output or scratch_path(spark, "tokens")
    write_token_files(
        load(spark, data_dir, "documents"), output_dir, END_ID, tokenizer_path
    )
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    return stored_tokens.selectExpr(
        "doc_id", "start", _PACKED_TOKEN_COUNT_EXPR, "crc32(ids) AS ids_crc32"
    )


def quality_rule_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the quality rule results, and report each document's metrics and policy outcomes."""
    rule_results = write_rule_results(
        load(spark, data_dir, "documents"), output or scratch_path(spark, "ledger")
    )
    return apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes_policy(rule_results, BASE_POLICY)).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def quality_rule_ablations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the quality rule results, and report what dropping each rule from the current policy would recover."""
    return compute_ablations(
        write_rule_results(
            load(spark, data_dir, "documents"), output or scratch_path(spark, "ledger")
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    return find_contamination(
        *load_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Report each document's shard and slot, and the shard it would get if one more shard were added."""
    records = select_text_columns(load(spark, data_dir, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32("text").alias("text_crc32"),
    )
    scaled_out_shard = compute_placement(
        col("doc_id"), build_balanced_tree(shards + 1)
    )["shard"]
    return assign_shards(records, build_balanced_tree(shards)).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report the digests of its token ids and decoded text."""
    encoded = encode_documents(
        load(spark, data_dir, "documents"), tokenizer_path, packed=True, round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        _PACKED_TOKEN_COUNT_EXPR,
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in an earlier document, and report line counts and a digest per document."""
    deduplicated = drop_repeated_lines(load(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def periodic_runs(
    spark: SparkSession, data_dir: str, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Collapse runs of repeated words, and report each document's longest run and a digest of the remaining words."""
    return build_periodic_run_report(load(spark, data_dir, "documents"), min_words)


def build_periodic_run_report(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Return each row's run count, longest run (the first on a tie), and digests of its runs and remaining words."""
    longest_run_expr = (
        "get(runs, array_position(runs.length, array_max(runs.length)) - 1) AS longest"
    )
    serialized_runs = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        collapse_runs(docs, min_words)
        .selectExpr("*", longest_run_expr)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period AS exponent_milli"),
            sha2(array_join(serialized_runs, ""), 256).alias("runs_sha256"),
            sha2(array_join(extract_words("text"), " "), 256).alias("collapsed_sha256"),
        )
    )


def merkle_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Write the corpus's Merkle manifest, and report each document's leaf, subroot, root and proof."""
    output_dir = output or scratch_path(spark, "manifest")
    return write_manifest(
        load(spark, data_dir, "documents"), output_dir, fan_out
    ).proofs()


def manifest_audit(
    spark: SparkSession, data_dir: str, manifest: str | None = None
) -> DataFrame:
    """Verify the corpus against a stored manifest, by default the one in ``<data_dir>/manifest``."""
    return build_proof_report(
        read_manifest(spark, manifest or f"{data_dir}/manifest"),
        load(spark, data_dir, "documents"),
    )


def build_proof_report(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return each manifest leaf's proof digest, and whether the proof verifies its document against the root."""
    siblings = array_join(
        transform("proof", lambda step: concat(step["before"], step["after"])), ""
    )
    return manifest.verify(docs).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )
