"""Write a corpus as token id files, and read back all documents or a subset.

Each task writes its ``doc_id`` range to its own files, in the format described in ``token_frames``. The folder's
``manifest``, a Parquet table with one row per file, is written last. It lists only files from successful tasks,
so orphan files left by a lost executor are never read.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit
from tokenizers import Tokenizer

from tablewise.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    list_array,
    slices_by_size,
    run_offsets,
)
from tablewise.llm.documents import deduplicate_by_id, select_text_columns, total_bytes
from tablewise.llm.token_chunks import (
    ChunkEncoder,
    pack_token_ids,
    read_tokenizer,
    build_safe_split_table,
)
from tablewise.llm.token_frames import FrameReader, FrameWriter
from tablewise.operators.joins import union_all
from tablewise.operators.running import (
    PREVIOUS_ROW,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tablewise.session import checkpoint, shuffle_partitions
from tablewise.sources.paths import StoragePath

TOKENS_PER_FILE = 1 << 27

# More text per task improves the hit rate of the chunk cache.
_TEXT_BYTES_PER_TASK = 96 << 20
_DOCUMENTS_PER_FILE = 1 << 20
_TOKENS_PER_BATCH = 1 << 20
_CHUNKS_PER_CALL = 1024
_WRITE_BUFFER_BYTES = 1 << 20
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    tokens_per_file: int = TOKENS_PER_FILE,
    compression_level: int = 1,
) -> None:
    """Encode each text with the tokenizers library, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``folder`` must not already contain a manifest, and Arrow must be able to open it from every executor: use a shared
    mount, HDFS, S3 or GCS. Files roll over at the first document boundary at or after ``tokens_per_file`` tokens.

    A null or empty text is written as just ``end_id``, and a long text is never split across frames. Documents are
    deduplicated with ``deduplicate_by_id``. Other columns are ignored, and empty input produces an empty manifest.
    """
    folder, tokenizer_json = str(
        StoragePath(docs.sparkSession, folder)
    ), read_tokenizer(tokenizer_path)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    if end_id < 0 or max_token_id >= 1 << 31:
        raise ValueError("Token ids must be from 0 to 2**31 - 1.")
    width = 2 if max_token_id < 1 << 16 else 4
    split_table = build_safe_split_table(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(
            partial(_encode, _load_untruncated_tokenizer(tokenizer_json)), split_table
        )
        documents = _append_end_token(encoder.encode_batches(batches), end_id)
        filesystem, root = _resolve_filesystem(folder)
        for first_document in documents:
            filesystem.create_dir(root)
            file_name = f"tokens-{first_document[0]:019d}-{uuid.uuid4().hex}.zst"
            with filesystem.open_output_stream(
                f"{root}/{file_name}", None, _WRITE_BUFFER_BYTES
            ) as stream:
                writer = FrameWriter(stream, width, compression_level)
                for document in chain([first_document], documents):
                    writer.add(*document)
                    if (
                        writer.n_tokens >= tokens_per_file
                        or len(writer.doc_ids) >= _DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            yield _manifest_row(file_name, writer)

    corpus = select_text_columns(deduplicate_by_id(docs))
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * (
        total_bytes(corpus) // (n_cores * _TEXT_BYTES_PER_TASK) + 1
    )
    sorted_corpus = corpus.repartitionByRange(
        n_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    files = checkpoint(sorted_corpus.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    manifest = with_running_aggregates(
        files, [], ["first_doc_id"], start=running_sum("n_tokens", PREVIOUS_ROW)
    )
    manifest.fillna({"start": 0}).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_ids: DataFrame | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read token files as ``doc_id``, ``start`` (the token offset in the corpus) and ``ids``, verifying checksums.

    If ``requested_ids`` (a ``doc_id`` table) is given, only those documents' frames are fetched and decompressed. Null
    and unknown ids are skipped, and duplicates return one row. With ``packed``, ``ids`` is in ``pack_token_ids`` format.
    """
    folder = str(StoragePath(spark, folder))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(folder)
        for file_name, token_offset, doc_ids in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            with filesystem.open_input_file(f"{root}/{file_name}") as file:
                yield from _read_documents(
                    FrameReader(file), token_offset.as_py(), doc_ids.values, packed
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    if requested_ids is None:
        requests = manifest.withColumn("doc_ids", lit(None).cast("array<long>"))
    else:
        requests = manifest.join(
            _group_ids_by_file(requested_ids, manifest), "first_doc_id"
        )
    repartitioned = requests.select("file", "start", "doc_ids").repartition(
        shuffle_partitions(spark), "file"
    )
    return repartitioned.mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _group_ids_by_file(requested_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """Group the requested ids by the ``first_doc_id`` of the file whose id range contains them."""
    doc_ids = checkpoint(
        requested_ids.select(col("doc_id").cast("long")).dropna().distinct()
    )
    file_ranges = manifest.select(
        col("first_doc_id").alias("doc_id"), "first_doc_id", "last_doc_id"
    )
    merged = union_all([file_ranges, doc_ids.withColumn("is_wanted", lit(True))])
    with_file_range = with_running_aggregates(
        merged,
        [],
        ["doc_id", "is_wanted"],
        first=running_max("first_doc_id"),
        last=running_max("last_doc_id"),
    )
    matched = with_file_range.filter(col("is_wanted") & (col("doc_id") <= col("last")))
    return matched.groupBy(col("first").alias("first_doc_id")).agg(
        collect_list("doc_id").alias("doc_ids")
    )


def _read_documents(
    reader: FrameReader, token_offset: int, requested_ids: pa.Array | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    selected_frames = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        selected_frames = selected_frames[
            np.isin(reader.doc_ids, requested_ids.to_numpy())
        ]
    sizes = np.diff(reader.starts)
    for part in slices_by_size(sizes[selected_frames], _TOKENS_PER_BATCH):
        frames = selected_frames[part]
        contiguous_runs = pairwise(run_offsets(frames - np.arange(len(frames))))
        ids = [
            ids
            for start, stop in contiguous_runs
            for ids in reader.documents(frames[start], frames[stop - 1] + 1)
        ]
        id_lists = list_array(
            np.concatenate(ids).astype(np.int32), sizes_to_offsets(sizes[frames])
        )
        metadata = {
            "doc_id": reader.doc_ids[frames],
            "start": token_offset + reader.starts[frames],
        }
        yield pa.record_batch(
            {**metadata, "ids": pack_token_ids(id_lists) if packed else id_lists}
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        folder.removeprefix("file:").replace("s3a://", "s3://", 1)
    )


def _load_untruncated_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(
    tokenizer: Tokenizer, chunks: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each chunk independently, passing many per tokenizer call as the words of a pre-tokenized sequence."""
    ids, sizes = [], []
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        words = chunks[start : start + _CHUNKS_PER_CALL]
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        sizes.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        )
    return np.concatenate(ids), np.concatenate(sizes)


def _append_end_token(
    batches: Iterator[pa.RecordBatch], end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        ids, offsets = flatten_lists(batch["ids"])
        terminated_ids = np.insert(ids.to_numpy(), offsets[1:], end_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(terminated_ids, (offsets + np.arange(len(offsets)))[1:-1]),
        )


def _manifest_row(file_name: str, writer: FrameWriter) -> pa.RecordBatch:
    row = {
        "file": file_name,
        "first_doc_id": writer.doc_ids[0],
        "last_doc_id": writer.doc_ids[-1],
        "n_documents": len(writer.doc_ids),
        "n_tokens": writer.n_tokens,
    }
    return pa.RecordBatch.from_pylist([row])
