"""Test every operator and stage on nulls, empty and long texts, duplicates, column name conflicts and empty input."""

import random
import re

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id
from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from tablewise.llm.bpe import encode_documents
from tablewise.llm.decontamination import find_contamination
from tablewise.llm.documents import select_text_columns
from tablewise.llm.jaccard_join import cluster_near_duplicates
from tablewise.llm.language_model import ModelConfig, score_with_language_model
from tablewise.llm.line_dedup import drop_repeated_lines
from tablewise.llm.merkle import write_manifest
from tablewise.llm.periodic_runs import collapse_runs
from tablewise.llm.quality_classifier import fit_line_crf, score_documents
from tablewise.llm.quality_rules import apply_policy, evaluate_rules
from tablewise.llm.sharding import assign_shards, build_balanced_tree
from tablewise.llm.substring_dedup import remove_repeated_passages
from tablewise.llm.suffix_dedup import remove_repeated_bytes
from tablewise.llm.token_chunks import read_tokenizer
from tablewise.llm.token_files import read_token_files, write_token_files
from tablewise.session import scratch_path
from tests.llm import brute_force
from tests.llm.corpora import random_text, words
from tests.support import assert_rows_equal, physical_plan, table

LONG = random_text(random.Random(0), 130_000)
SHORT = random_text(random.Random(1), 40)
ROWS = [
    (None, SHORT),
    (1, None),
    (2, ""),
    (3, LONG),
    (4, SHORT),
    (4, SHORT),
    (5, SHORT),
    (6, "a"),
    (6, "b"),
    (6, None),
]
DEDUPLICATED_TEXTS = {1: None, 2: "", 3: LONG, 4: SHORT, 5: SHORT, 6: "b"}
ITEMS = [(1, SHORT), (None, None)]
LABELS = [(4, 1), (6, 1), (None, None)]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "row count spans places words score ids key start n_words shard slot bucket unwanted_id trains a.b".split()
CONFLICTING_COLUMNS += (
    "runs tree digest position width proof owner dropped lane".split()
)


def make_edge_case_table(spark, rows):
    metadata = {"source": lit(None).cast("string"), "lang": lit(None).cast("string")}
    metadata["n_chars"] = lit(None).cast("long")
    docs = table(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns(
        metadata
        | {"tags": expr("map('k', 1)")}
        | {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def contamination(docs):
    return find_contamination(
        docs, table(docs.sparkSession, "item_id long, text string", ITEMS)
    )


def quality(docs):
    crf = fit_line_crf(
        docs, table(docs.sparkSession, "doc_id long, quality int", LABELS)
    )
    return score_documents(docs, crf).selectExpr(
        "doc_id", "score = 0", "score BETWEEN 0.5 AND 1"
    )


def token_files(docs):
    output_dir = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, end_id=2)
    return read_token_files(docs.sparkSession, output_dir).select("doc_id", "ids")


def language_model(docs):
    return score_with_language_model(docs, lit(None), ModelConfig(passes=1)).selectExpr(
        "doc_id", "n_tokens", "n_known", "score BETWEEN -1e9 AND 0"
    )


def manifest(docs):
    verified = write_manifest(docs, scratch_path(docs.sparkSession, "manifest")).verify(
        docs
    )
    return verified.select("doc_id", "leaf", "verified")


def encode_token_ids(text):
    return (
        Tokenizer.from_str(read_tokenizer())
        .encode(text or "", add_special_tokens=False)
        .ids
    )


# Maps each name to (operator, (doc_id, text) pairs it should cover, function giving the expected values for a pair).
OPERATORS = {
    "suffix_array_dedup": (
        lambda docs: remove_repeated_bytes(docs).select("doc_id", "kept"),
        DEDUPLICATED_TEXTS.items(),
        lambda doc_id, text: [b"" if doc_id == 5 else (text or "").encode()],
    ),
    "substring_dedup": (
        lambda docs: remove_repeated_passages(docs).select("doc_id", "text"),
        DEDUPLICATED_TEXTS.items(),
        lambda doc_id, text: ["" if doc_id == 5 else text or ""],
    ),
    "jaccard_join": (
        lambda docs: cluster_near_duplicates(docs).drop("representative"),
        DEDUPLICATED_TEXTS.items(),
        lambda doc_id, text: [4, 1] if text == SHORT else [doc_id, 0],
    ),
    "decontamination": (
        lambda docs: contamination(docs).select("doc_id", "n_words", "contaminated"),
        DEDUPLICATED_TEXTS.items(),
        lambda doc_id, text: [len(words(text)), text == SHORT],
    ),
    "quality_rules": (
        lambda docs: apply_policy(evaluate_rules(docs)).select(
            "doc_id", *brute_force.text_metrics(""), "kept"
        ),
        ROWS,
        lambda doc_id, text: [
            *brute_force.text_metrics(text).values(),
            text in (LONG, SHORT),
        ],
    ),
    "sharding": (
        lambda docs: assign_shards(docs, build_balanced_tree(1)).selectExpr(
            "doc_id", "text", "row", "shard", "slot < 10"
        ),
        ROWS,
        lambda doc_id, text: [text, "row", 0, True],
    ),
    "quality_classifier": (quality, ROWS, lambda doc_id, text: [not text, bool(text)]),
    "language_model": (
        language_model,
        DEDUPLICATED_TEXTS.items(),
        lambda doc_id, text: [len(words(text)) + 1, 0, True],
    ),
    "token_files": (
        token_files,
        DEDUPLICATED_TEXTS.items(),
        lambda doc_id, text: [[*encode_token_ids(text), 2]],
    ),
    "bpe": (encode_documents, ROWS, lambda doc_id, text: [encode_token_ids(text)]),
    "periodic_runs": (
        collapse_runs,
        ROWS,
        lambda doc_id, text: [len(words(text)), [], 0, text or ""],
    ),
    "merkle": (
        manifest,
        ROWS,
        lambda doc_id, text: [brute_force.leaf([doc_id, None, None, None, text]), True],
    ),
    "line_dedup": (
        lambda docs: drop_repeated_lines(docs).select("doc_id", "text"),
        [
            (doc_id, deduped_text)
            for doc_id, _, _, deduped_text in brute_force.deduplicate_lines(
                DEDUPLICATED_TEXTS
            )
        ],
        lambda doc_id, deduped_text: [deduped_text],
    ),
}
RETAINED_IDS_BY_STAGE = {
    "quality_classifier": [3, 4, 5, 6],
    "jaccard_join": [1, 2, 3, 4, 6],
    "substring_dedup": [1, 2, 3, 4, 6],
    "decontamination": [1, 2, 3, 6],
}


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("side_tables")
    table(spark, "item_id long, text string", ITEMS).write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    table(spark, "doc_id long, quality int", LABELS).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return str(tables_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows(spark, name):
    operator, expected_docs, expected_values = OPERATORS[name]
    assert_rows_equal(
        operator(make_edge_case_table(spark, ROWS)),
        [(doc_id, *expected_values(doc_id, text)) for doc_id, text in expected_docs],
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(spark, name):
    assert_rows_equal(OPERATORS[name][0](make_edge_case_table(spark, [])), [])


@pytest.mark.parametrize(
    "name", ["quality_rules", "decontamination", "sharding", "merkle"]
)
def test_operator_plan_has_no_python_udfs_or_cross_joins(spark, monkeypatch, name):
    plans, dataframe_cls = [], type(spark.range(1))
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or checkpoint(df),
    )
    plans.append(
        physical_plan(OPERATORS[name][0](make_edge_case_table(spark, ROWS[4:])))
    )
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "none"])
@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_cases(spark, side_tables, name, rows):
    docs = make_edge_case_table(spark, rows)
    result = dict(STAGES)[name](spark, docs, side_tables)
    if name in RETAINED_IDS_BY_STAGE:
        assert result.dtypes == docs.dtypes
        expected = [
            (doc_id, DEDUPLICATED_TEXTS[doc_id], None, [("k", 1)], *CONFLICTING_COLUMNS)
            for doc_id in RETAINED_IDS_BY_STAGE[name]
        ]
        assert_rows_equal(result.drop("source", "n_chars"), expected if rows else [])
    else:
        expected = [
            (doc_id, encode_token_ids(text))
            for doc_id, text in DEDUPLICATED_TEXTS.items()
            if rows
        ]
        assert_rows_equal(result.select("doc_id", "ids"), expected)


def test_single_small_file_is_split_across_partitions_without_row_loss(spark, tmp_path):
    source_df = spark.range(0, 40_000, 1, 1).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    source_df.write.parquet(str(tmp_path / "documents"))
    partitioned_df = select_text_columns(
        spark.read.parquet(str(tmp_path / "documents"))
    )
    assert partitioned_df.select(spark_partition_id()).distinct().count() >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert_rows_equal(partitioned_df, source_df.collect())
