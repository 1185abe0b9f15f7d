"""Remove passages found in an earlier document by compacting the corpus's De Bruijn graph.

Every window of k words is an edge from the node of its first k - 1 words to that of its last, and a text is a walk.
A *junction* is a node where walks merge, branch, start or end. Two junctions are connected by a nonbranching path,
which a walk traverses fully or not at all, so one row can represent all its edges (Minkin, Pham and Medvedev, 2017).

1. ``sieve`` selects candidate nodes that documents may share, and ``census`` finds the junctions from their neighbours.
2. Joining the junctions to the walks compacts each walk into paths.
3. Joining the paths to their first occurrences gives each its source position. An occurrence is removed only if its
   word count and cryptographic digest match those of the source.

Walks branch off a very common passage at almost every word, which splits it into many paths. A path whose source is in
the same batch is therefore verified locally and merged with adjacent paths before the shuffle.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    explode,
    inline,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tablewise.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedWords,
    flat_bytes,
    flatten_lists,
    list_array,
    mix64,
    parent_indices,
    ranges,
    split_batches,
    segment_sums,
    window_hashes,
)
from tablewise.llm.census import Occurrences, find_duplicate_key_positions
from tablewise.llm.documents import (
    deduplicate_by_id,
    repartition_and_sort_by_id,
    text_or_empty,
    select_text_columns,
    total_bytes,
)
from tablewise.llm.sieve import Runs, find_candidate_runs
from tablewise.llm.spans import SPANS_TYPE, Spans, merge, merge_span_lists, without
from tablewise.operators.joins import never_broadcast

WINDOW_WORDS = 13

# Estimate used only to choose the number of buckets.
_BYTES_PER_WORD = 6
_DIGEST_BYTES = 16
_PATH_KEY = ["first_edge", "last_node"]
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, text string"
)


def find_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find the compacted paths that also occur in a document with a lower id, and locate their first occurrence.

    Returns ``doc_id``, ``start`` and ``end`` in words, ``source_doc_id`` and ``source_start``. Consecutive paths
    overlap by one node. Edge cases are handled as in ``remove_repeated_passages``.
    """
    corpus = select_text_columns(deduplicate_by_id(docs))
    return _find_passages(
        repartition_and_sort_by_id(corpus), total_bytes(corpus), window, trace_all=True
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also occur in a document with a lower id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` word spans, and the remaining ``text``.
    A word is removed with its trailing whitespace; everything else is unchanged. Windows are matched against the
    original input, and repeats within one document are ignored.

    Null text is treated as empty, and long texts are searched in full. Among identical texts, the lowest id is kept.
    The input first goes through ``deduplicate_by_id``. Other columns are ignored, and empty input gives empty output.
    """
    return _deduplicate_passages(select_text_columns(deduplicate_by_id(docs)), window)


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate like ``remove_repeated_passages``, but keep all columns and drop documents that lose every word."""
    # Pass the original row through as a struct, replacing its text with a flag so that nulls can be restored.
    row = struct("*").withField("text", col("text").isNotNull()).alias("row")
    corpus = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), row
    )
    restored_row = col("row").withField("text", when(col("row.text"), col("text")))
    return (
        _deduplicate_passages(corpus, window)
        .filter("n_removed = 0 OR n_removed < n_words")
        .select(inline(array(restored_row)))
    )


def _deduplicate_passages(corpus: DataFrame, window: int) -> DataFrame:
    """Remove repeated passages, appending any columns other than ``doc_id`` and ``text`` to the result."""
    schema = StructType(
        [*StructType.fromDDL(_RESULT_SCHEMA), *corpus.drop("doc_id", "text").schema]
    )
    partitioned_docs = repartition_and_sort_by_id(corpus)
    passages = _find_passages(
        partitioned_docs, total_bytes(corpus), window, trace_all=False
    )
    spans = passages.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return partitioned_docs.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans, schema
    )


def _find_passages(
    partitioned_docs: DataFrame, n_bytes: int, window: int, trace_all: bool
) -> DataFrame:
    """Find repeated spans. Unless ``trace_all`` is set, those resolved within a batch are merged and have no source."""
    if window < 2:
        raise ValueError("An edge needs at least two words.")
    node_words = window - 1
    estimated_words = n_bytes // _BYTES_PER_WORD
    candidates = find_candidate_runs(
        partitioned_docs,
        _word_hashes,
        node_words,
        max(node_words // 2, 1),
        estimated_words,
        across_documents=True,
    )
    extract_nodes = partial(_nodes_with_neighbours, node_words)
    junctions = find_duplicate_key_positions(
        partitioned_docs.join(candidates, "doc_id"),
        extract_nodes,
        estimated_words,
        differing_in="value",
    )
    paths = partitioned_docs.join(junctions, "doc_id").mapInArrow(
        partial(_compact_paths, node_words, trace_all),
        "first_edge long, last_node long, n_words int, digest binary, doc_id long, starts array<int>",
    )
    first_occurrence = F.min(
        struct("doc_id", array_min("starts").alias("start"), "n_words", "digest")
    )
    is_resolved = col("digest").isNull()
    sources = (
        paths.filter(~is_resolved)
        .groupBy(*_PATH_KEY)
        .agg(first_occurrence.alias("source"), F.max("doc_id").alias("last_doc_id"))
    )
    matches_source = (col("n_words") == col("source.n_words")) & (
        col("digest") == col("source.digest")
    )
    return (
        paths.join(
            never_broadcast(
                _force_shuffle(sources.filter("last_doc_id > source.doc_id"))
            ),
            _PATH_KEY,
            "left",
        )
        .filter(is_resolved | matches_source & (col("doc_id") > col("source.doc_id")))
        .withColumn("start", explode("starts"))
        .select(
            "doc_id",
            "start",
            (col("start") + col("n_words")).alias("end"),
            col("source.doc_id").alias("source_doc_id"),
            col("source.start").alias("source_start"),
        )
    )


def _force_shuffle(sources: DataFrame) -> DataFrame:
    """Hide the partitioning by path from the optimizer: Spark splits a skewed key only if both join sides shuffle."""
    return sources.select(
        *[col(name).bitwiseXOR(0).alias(name) for name in _PATH_KEY], "source"
    )


def _word_hashes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedWords(strings)
    return words.hashes(), words.bounds


def _nodes_with_neighbours(
    node_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Occurrences]:
    """Yield candidate nodes with a hash of their adjacent words. The document id is the sentinel at text boundaries."""
    for batch in split_batches(batches):
        hashes, offsets = _word_hashes(batch["text"])
        packed_runs, list_offsets = flatten_lists(batch["places"])
        doc_idx = parent_indices(list_offsets)
        runs = Runs.unpack(
            packed_runs.to_numpy()[np.lexsort((packed_runs.to_numpy(), doc_idx))]
        )
        positions = ranges(runs.firsts, runs.sizes)
        doc_idx = np.repeat(doc_idx, runs.sizes)
        doc_ids = batch["doc_id"].to_numpy()[doc_idx]
        starts = offsets[doc_idx] + positions
        ends = starts + node_words
        sentinels = mix64(doc_ids)
        prev_hashes = np.where(positions > 0, hashes[starts - 1], sentinels)
        next_hashes = np.where(
            ends < offsets[doc_idx + 1], hashes.take(ends, mode="clip"), sentinels
        )
        node_hashes = window_hashes(hashes, node_words)[starts]
        yield Occurrences(
            node_hashes,
            doc_ids,
            positions,
            prev_hashes * np.uint64(GOLDEN_GAMMA) + next_hashes,
        )


def _compact_paths(
    node_words: int, trace_all: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the paths between consecutive junctions of each walk.

    Anything before a walk's first junction or after its last occurs in no other walk.
    """
    for batch in split_batches(batches):
        words = TokenizedWords(batch["text"])
        positions, list_offsets = flatten_lists(batch["places"])
        doc_idx = parent_indices(list_offsets)
        junctions = np.sort(words.bounds[doc_idx] + positions.to_numpy())
        same_doc = doc_idx[1:] == doc_idx[:-1]
        first_nodes = junctions[:-1][same_doc]
        last_nodes = junctions[1:][same_doc]
        doc_idx = doc_idx[1:][same_doc]
        hashes = words.hashes()
        node_hashes = window_hashes(hashes, node_words)
        key_columns = {
            "first_edge": (
                mix64(node_hashes[first_nodes]) + hashes[first_nodes + node_words]
            ).view(np.int64),
            "last_node": node_hashes[last_nodes].view(np.int64),
            "n_words": (last_nodes + node_words - first_nodes).astype(np.int32),
            "digest": _span_digests(words, first_nodes, last_nodes + node_words),
            "doc_id": batch["doc_id"].to_numpy()[doc_idx],
        }
        occurrences = pa.table(
            {
                **key_columns,
                "start": (first_nodes - words.bounds[doc_idx]).astype(np.int32),
            }
        )
        if not trace_all:
            is_resolved = _has_source_in_batch(occurrences)
            yield _build_resolved_spans(occurrences.filter(is_resolved))
            occurrences = occurrences.filter(~is_resolved)
        paths_per_doc = occurrences.group_by(
            list(key_columns), use_threads=False
        ).aggregate([("start", "list")])
        yield from paths_per_doc.rename_columns({"start_list": "starts"}).to_batches()


def _has_source_in_batch(occurrences: pa.Table) -> np.ndarray:
    encoded_digests = occurrences["digest"].combine_chunks().dictionary_encode()
    doc_ids = occurrences["doc_id"].to_numpy()
    path_idx = encoded_digests.indices.to_numpy()
    min_doc_ids = np.full(len(encoded_digests.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, path_idx, doc_ids)
    return doc_ids > min_doc_ids[path_idx]


def _build_resolved_spans(occurrences: pa.Table) -> pa.RecordBatch:
    """Merge occurrences into rows of the path schema, with null digests and keys that only spread them over tasks."""
    doc_ids, starts, sizes = (
        occurrences[name].to_numpy() for name in ("doc_id", "start", "n_words")
    )
    doc_ids, starts, ends = merge(doc_ids, starts, starts + sizes)
    return pa.record_batch(
        {
            "first_edge": doc_ids,
            "last_node": starts,
            "n_words": (ends - starts).astype(np.int32),
            "digest": pa.nulls(len(starts), pa.binary()),
            "doc_id": doc_ids,
            "starts": list_array(starts.astype(np.int32), np.arange(len(starts) + 1)),
        }
    )


def _span_digests(
    words: TokenizedWords, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    normalized_bytes, offsets = flat_bytes(
        pc.binary_join_element_wise(words.strings(), b"", b" ")
    )
    spans = zip(offsets[starts].tolist(), offsets[ends].tolist())
    view = memoryview(normalized_bytes)
    return pa.array(
        [
            blake2b(view[start:end], digest_size=_DIGEST_BYTES).digest()
            for start, end in spans
        ],
        pa.binary(),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedWords(batch["text"])
        spans = merge_span_lists(batch["spans"])
        doc_idx = parent_indices(spans.bounds)
        word_starts = np.append(words.starts, len(words.data))
        doc_starts = words.byte_bounds[doc_idx]
        starts = word_starts[words.bounds[doc_idx] + spans.starts]
        ends = np.minimum(
            word_starts[words.bounds[doc_idx] + spans.ends],
            words.byte_bounds[doc_idx + 1],
        )
        remaining = without(
            words.data,
            words.byte_bounds,
            Spans(starts - doc_starts, ends - doc_starts, spans.bounds),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": segment_sums(spans.ends - spans.starts, spans.bounds),
                "removed": spans.to_arrow(),
                "text": remaining.view(pa.string()),
                **{
                    name: batch[name]
                    for name in batch.schema.names
                    if name not in ("doc_id", "text", "spans")
                },
            }
        )
