"""Test the pipeline end to end on the sample tables, checking stages against brute force, and test resumed runs."""

from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from corpus_pipeline import STAGES, run
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, load_sample_texts, words


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    encoded = collect_by_id(run(spark, data_dir, str(tmp_path)))
    stage_outputs = [
        pq.read_table(tmp_path / name).to_pandas() for name, _ in STAGES[:-1]
    ]
    filtered, deduped, trimmed, decontaminated = (
        dict(zip(output.doc_id, output.text)) for output in stage_outputs
    )
    for output in stage_outputs:
        assert (
            list(output.columns)
            == pq.read_schema(f"{data_dir}/documents.parquet").names
        )
        assert (output.n_chars == output.text.str.len()).all()

    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    assert np.mean(labels.doc_id.isin(filtered) == labels.quality) >= 0.97
    assert deduped == {
        n: filtered[n]
        for n, (class_id, _) in brute_force.classes(filtered).items()
        if n == class_id
    }
    removed = brute_force.repeated_words(deduped, 13)
    remaining = {
        doc_id: brute_force.remaining_words(text, removed[doc_id])
        for doc_id, text in deduped.items()
    }
    assert {doc_id: words(text) for doc_id, text in trimmed.items()} == {
        n: doc_words for n, doc_words in remaining.items() if doc_words
    }
    contamination = brute_force.contamination(
        trimmed, load_sample_texts(data_dir, "benchmark").items()
    )
    assert decontaminated == {
        doc_id: text
        for doc_id, text in trimmed.items()
        if not contamination[doc_id]["contaminated"]
    }
    assert len(filtered) > len(deduped) >= len(trimmed) > len(decontaminated)
    digests = {
        doc_id: sha256(text.encode()).hexdigest()
        for doc_id, text in decontaminated.items()
    }
    assert {doc_id: row["decoded_sha256"] for doc_id, row in encoded.items()} == digests


@pytest.fixture
def with_filters(monkeypatch):
    """Provide a function that replaces the pipeline stages with filters and returns a list recording their calls."""

    def patch_stages(**conditions):
        calls = []

        def make_stage(name):
            return lambda spark, docs, sf_dir: calls.append(name) or docs.where(
                conditions[name]
            )

        monkeypatch.setattr(
            "corpus_pipeline.STAGES", [(name, make_stage(name)) for name in conditions]
        )
        return calls

    return patch_stages


def test_resume_runs_only_incomplete_stages(
    spark, small_data_dir, tmp_path, with_filters
):
    with_filters(
        even="doc_id % 2 = 0",
        long="boolean(raise_error('made-up crash'))",
        late="doc_id > 20",
    )
    with pytest.raises(Exception, match="made-up crash"):
        run(spark, small_data_dir, str(tmp_path))
    # Simulate a partial file left by an interrupted write.
    partial_file = tmp_path / "long" / "part-0.parquet"
    partial_file.parent.mkdir(exist_ok=True)
    partial_file.write_bytes(b"PAR1")

    calls = with_filters(
        even="doc_id % 2 = 0", long="length(text) > 500", late="doc_id > 20"
    )
    expected = {
        n
        for n, text in load_sample_texts(small_data_dir).items()
        if n % 2 == 0 and len(text) > 500 and n > 20
    }
    for _ in range(2):
        assert (
            collect_by_id(run(spark, small_data_dir, str(tmp_path), resume=True)).keys()
            == expected
        )
        assert calls == ["long", "late"]
    assert expected and partial_file.exists()
    assert {path.name for path in tmp_path.iterdir()} == {
        "even",
        "long",
        "long.2",
        "late",
    }


def test_existing_output_is_rejected_without_resume_or_after_adding_stage(
    spark, small_data_dir, tmp_path, with_filters
):
    with_filters(late="doc_id > 20")
    run(spark, small_data_dir, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run(spark, small_data_dir, str(tmp_path))
    with_filters(even="doc_id % 2 = 0", late="doc_id > 20")
    for _ in range(2):
        with pytest.raises(ValueError, match="late"):
            run(spark, small_data_dir, str(tmp_path), resume=True)
    with pytest.raises(ValueError, match="output folder"):
        run(spark, small_data_dir, resume=True)
