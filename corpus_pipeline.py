"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, decontamination, tokenization.

Each stage reads the previous stage's output, and all but the last preserve the input schema. Null text is treated as
empty, and long text is not truncated. Each stage drops rows with a null id and deduplicates by id, keeping the row
with the maximum text value. Empty input produces empty output, and extra columns pass through regardless of name.
"""

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablewise.datasets import load
from tablewise.llm.bpe import encode_documents
from tablewise.llm.decontamination import drop_contaminated
from tablewise.llm.documents import deduplicate_by_id
from tablewise.llm.jaccard_join import drop_near_duplicates
from tablewise.llm.quality_classifier import MIN_SCORE, fit_line_crf, quality_score
from tablewise.llm.substring_dedup import cut_repeated_passages
from tablewise.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Documents with no words are always dropped."""
    docs = deduplicate_by_id(docs)
    return docs.filter(
        quality_score(fit_line_crf(docs, load(spark, sf_dir, "labels"))) >= MIN_SCORE
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with no words.

    If the ``n_chars`` column exists, it is recomputed from the remaining text.
    """
    deduplicated_df = cut_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words belong to passages found in ``benchmark``."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and the SHA-256 of the decoded text."""
    encoded_df = encode_documents(deduplicate_by_id(docs), round_trip=True)
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeats),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, *, resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``. Each writes to a subdirectory of ``output`` or of a new shared scratch path.

    An existing subdirectory is an error unless ``resume`` is set, which assumes an interrupted run on the same input
    tables. Completed stages are then read back instead of recomputed. Incomplete output is left in place, and the
    stage is rerun into a directory suffixed with the attempt number, e.g. ``jaccard_join.2``.
    """
    if resume and output is None:
        raise ValueError("To resume a run, name its output folder.")
    output_dir = output or scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    paths = [f"{output_dir}/{name}" for name, _ in STAGES]
    if resume:
        paths = [_resolve_output_path(spark, path) for path in paths]
    completed_paths = [path for path in paths if resume and _path_exists(spark, path)]
    if completed_paths != paths[: len(completed_paths)]:
        raise ValueError(
            f"{completed_paths[-1]} is from another run: a stage before it is not finished."
        )
    for path, (_, stage) in zip(paths, STAGES):
        if path not in completed_paths:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _resolve_output_path(spark: SparkSession, base_path: str) -> str:
    attempt_paths = chain(
        [base_path], (f"{base_path}.{attempt}" for attempt in count(2))
    )
    return next(
        path
        for path in attempt_paths
        if not _path_exists(spark, path) or _path_exists(spark, f"{path}/_SUCCESS")
    )


def _path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )
