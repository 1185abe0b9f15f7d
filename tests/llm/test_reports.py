"""Test the built-in report jobs against brute-force results on the sample tables."""

import runpy
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tablewise.llm import reports
from tablewise.llm.token_chunks import read_tokenizer
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, load_sample_texts, words
from tests.support import assert_matches_specification, assert_rows_equal


@pytest.fixture(scope="module")
def corpus(data_dir):
    return dict(sorted(load_sample_texts(data_dir).items()))


@pytest.fixture(scope="module")
def token_ids(corpus):
    encodings = Tokenizer.from_str(read_tokenizer()).encode_batch(
        list(corpus.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(corpus, encodings)}


@pytest.fixture(scope="module")
def quality(data_dir):
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.mark.parametrize(
    "job",
    [reports.substring_dedup, reports.benchmark_contamination, reports.line_dedup],
)
def test_job_matches_sql_specification(spark, small_data_dir, job):
    assert_matches_specification(job, job(spark, small_data_dir), small_data_dir)


def test_suffix_array_dedup(spark, data_dir, corpus):
    expected = [
        (
            doc_id,
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["removed"]),
            digest(row["kept"]),
        )
        for doc_id, row in brute_force.repeated_bytes(corpus, 100).items()
    ]
    result = reports.suffix_array_dedup(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [*["bigint"] * 4, "string"]
    assert_rows_equal(result, expected)


def test_substring_dedup(spark, data_dir, corpus):
    removed = brute_force.repeated_words(corpus, 13)
    deduped = {
        doc_id: " ".join(brute_force.remaining_words(text, removed[doc_id]))
        for doc_id, text in corpus.items()
    }
    expected = [
        (
            doc_id,
            len(words(corpus[doc_id])),
            len(removed[doc_id]),
            digest(deduped[doc_id]),
        )
        for doc_id in corpus
    ]
    assert_rows_equal(reports.substring_dedup(spark, data_dir), expected)


def test_near_duplicate_classes(spark, data_dir, corpus):
    expected = [
        (doc_id, *class_info)
        for doc_id, class_info in brute_force.classes(corpus).items()
    ]
    assert_rows_equal(
        reports.near_duplicate_classes(spark, data_dir).drop("representative"), expected
    )


def test_token_file_round_trip(spark, data_dir, token_ids):
    ids_with_eos = [np.array([*ids, 2], "<u4") for ids in token_ids.values()]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for doc_id, offset, ids in zip(token_ids, offsets, ids_with_eos)
    ]
    assert_rows_equal(reports.token_file_round_trip(spark, data_dir), expected)


def test_bpe_round_trip(spark, data_dir, corpus, token_ids):
    expected = [
        (n, len(ids), digest(np.array(ids, "<u4")), digest(corpus[n]))
        for n, ids in token_ids.items()
    ]
    assert_rows_equal(reports.bpe_round_trip(spark, data_dir), expected)


def test_quality_scores_predict_held_out_labels(spark, data_dir, corpus, quality):
    rows = collect_by_id(reports.quality_scores(spark, data_dir))
    assert rows.keys() == corpus.keys()
    for doc_id, row in rows.items():
        assert 0 <= row["score"] <= 1
        assert (row["held_out"], row["predicted"]) == (
            assign_fold(doc_id) == 0,
            row["score"] >= 0.3,
        )
    assert (
        np.mean(
            [
                rows[n]["predicted"] == label
                for n, label in quality.items()
                if assign_fold(n) == 0
            ]
        )
        >= 0.95
    )


def test_quality_rule_verdicts(spark, data_dir, corpus, quality):
    rows = collect_by_id(reports.quality_rule_verdicts(spark, data_dir))
    for doc_id, text in corpus.items():
        row, expected = rows[doc_id], brute_force.text_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    assert (
        np.mean(
            [
                rows[n]["kept"] == label
                for n, label in quality.items()
                if not rows[n]["base_failed"]
            ]
        )
        >= 0.95
    )


def test_benchmark_contamination(spark, data_dir, corpus):
    contamination = brute_force.contamination(
        corpus, load_sample_texts(data_dir, "benchmark").items()
    )
    assert any(row["contaminated"] for row in contamination.values())
    expected = [
        (
            n,
            row["n_words"],
            row["n_hit"],
            len(row["item_ids"]),
            digest(",".join(row["item_ids"])),
            row["contaminated"],
        )
        for n, row in contamination.items()
    ]
    assert_rows_equal(reports.benchmark_contamination(spark, data_dir), expected)


def test_shard_assignment(spark, data_dir, corpus):
    rows = collect_by_id(reports.shard_assignment(spark, data_dir))
    slots = defaultdict(list)
    for doc_id, text in corpus.items():
        row, text_bytes = rows[doc_id], text.encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "key",
        )
        assert row["grown_shard"] in (row["shard"], 40)
        slots[row["shard"]].append(row["slot"])
    assert {shard: sorted(shard_slots) for shard, shard_slots in slots.items()} == {
        n: list(range(len(slots[n]))) for n in range(40)
    }
    assert Counter(row["grown_shard"] for row in rows.values())[40] > 0


def test_language_model_scores(spark, data_dir, corpus):
    rows = collect_by_id(reports.language_model_scores(spark, data_dir))
    for doc_id, expected in brute_force.unigram_scores(
        corpus, [n for n in corpus if assign_fold(n) != 1]
    ).items():
        assert {name: rows[doc_id][name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )
        assert rows[doc_id]["held_out"] == (assign_fold(doc_id) == 1)
    held_out = [row for row in rows.values() if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.1 * sum(
        row["n_tokens"] for row in held_out
    )


def test_command_line(spark, small_data_dir, tmp_path, monkeypatch):
    output_path = str(tmp_path / "shards")
    monkeypatch.setattr("tablewise.cli.build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv",
        [
            "llm",
            "shard_assignment",
            small_data_dir,
            "--shards",
            "3",
            "--result",
            output_path,
        ],
    )
    runpy.run_module("tablewise.llm", run_name="__main__")
    assert set(pq.read_table(output_path)["shard"].to_pylist()) == {0, 1, 2}
