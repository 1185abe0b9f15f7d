"""Deduplicate lines shared across documents, such as menus and licence notices, keeping them in the first document.

Instead of joining lines to each other, documents probe the arrays of a ``line_index``. If the measured index size is
small enough, it is broadcast and no shuffle is needed. Otherwise the probes, a few numbers each, are shuffled by shard.
A skewed shard, such as one holding a very common line, is salted and replicated to spread its probes across tasks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, collect_list, count, pmod, xxhash64

from tablewise.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    list_array,
    parent_indices,
    run_offsets,
    split_batches,
    segment_sums,
)
from tablewise.llm.documents import deduplicate_by_id, select_text_columns
from tablewise.llm.line_index import (
    LineIndex,
    Shard,
    hash_lines,
    keys_to_columns,
    keys_from_columns,
    get_shard_ids,
    split_lines,
    write_line_index,
)
from tablewise.operators.joins import enrich_join, fits_broadcast, never_broadcast
from tablewise.session import checkpoint, interim_tables, scratch_path

MIN_DOCUMENTS = 2
PROBES_PER_SALT = 1 << 20

_RESULT_SCHEMA = "doc_id long, n_lines long, n_dropped long, text string"
_RepeatPredicate = Callable[[Shard, np.ndarray, np.ndarray], np.ndarray]


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = MIN_DOCUMENTS,
    probes_per_lane: int = PROBES_PER_SALT,
) -> DataFrame:
    """Drop each line that occurs in at least ``min_documents`` documents, except from the one with the minimum id.

    Document frequencies come from ``index``, which by default is built from ``docs`` and written to the shared folder.
    Lines are split on line feeds and compared using ``hash_lines``; short lines are always kept. Returns ``doc_id``,
    ``n_lines`` before deduplication, ``n_dropped``, and the remaining lines, unchanged, as ``text``.
    ``probes_per_lane`` only limits the rows per task.

    A null or empty text is one empty line, and long texts are not truncated. A line repeated within a document counts
    once. The input is deduplicated with ``deduplicate_by_id``. Other columns are ignored, and empty input produces
    empty output.
    """
    if min_documents < 2:
        raise ValueError("It takes at least two documents to repeat a line.")

    def is_duplicate(shard: Shard, keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        counts, min_doc_ids = shard.probe(keys)
        return (counts >= min_documents) & (min_doc_ids != doc_ids)

    corpus = select_text_columns(deduplicate_by_id(docs))
    index = index or write_line_index(docs, scratch_path(docs.sparkSession, "lines"))
    if fits_broadcast(index.shards):
        return _probe_map_side(corpus, index, is_duplicate)
    lines_to_drop = never_broadcast(
        _probe_with_shuffle(corpus, index, is_duplicate, probes_per_lane)
    )
    return corpus.join(lines_to_drop, "doc_id", "left").mapInArrow(
        _drop_listed_lines, _RESULT_SCHEMA
    )


def _probe_map_side(
    corpus: DataFrame, index: LineIndex, is_duplicate: _RepeatPredicate
) -> DataFrame:
    broadcast_shards = corpus.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    min_characters = index.min_characters

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shards = {row["shard"]: Shard(row) for row in broadcast_shards.value}
        for batch in split_batches(batches, 8 << 20):
            hashed = hash_lines(batch["text"], min_characters)
            doc_ids, shard_ids = batch["doc_id"].to_numpy()[
                hashed.text_numbers()
            ], get_shard_ids(hashed.keys, n_shards)
            order, is_dropped = np.argsort(shard_ids), np.zeros(len(hashed.lines), bool)
            for indices in (
                order[start:stop]
                for start, stop in pairwise(run_offsets(shard_ids[order]))
            ):
                if shard := shards.get(shard_ids[indices[0]]):
                    is_dropped[hashed.long_enough[indices]] = is_duplicate(
                        shard, hashed.keys[indices], doc_ids[indices]
                    )
            yield _kept(batch, hashed.lines, hashed.bounds, is_dropped)

    return corpus.mapInArrow(deduplicate_partition, _RESULT_SCHEMA)


def _probe_with_shuffle(
    corpus: DataFrame,
    index: LineIndex,
    is_duplicate: _RepeatPredicate,
    probes_per_lane: int,
) -> DataFrame:
    """Return the line numbers to remove as ``dropped``, for each document that has any."""

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        locations = probes.select(["doc_id", "line"])
        if not len(probes) or not len(shard):
            return locations[:0]
        return locations.filter(
            is_duplicate(
                Shard(shard.to_pylist()[0]),
                keys_from_columns(probes),
                probes["doc_id"].to_numpy(),
            )
        )

    build_probes = partial(_build_probes, index.n_shards, index.min_characters)
    with interim_tables(corpus.sparkSession, "probes") as store:
        probes = store(
            corpus.mapInArrow(
                build_probes, "shard long, high long, low long, doc_id long, line long"
            )
        )
        salt_counts = checkpoint(
            probes.groupBy("shard").agg(
                ceil(count("*") / probes_per_lane).alias("lanes")
            )
        )
        salted_probes = enrich_join(probes, salt_counts, ["shard"]).withColumn(
            "lane", pmod(xxhash64("doc_id", "line"), "lanes")
        )
        shard_replicas = enrich_join(index.shards, salt_counts, ["shard"]).selectExpr(
            "*", "explode(sequence(0, lanes - 1)) AS lane"
        )
        cogrouped = (
            salted_probes.drop("lanes")
            .groupBy("shard", "lane")
            .cogroup(shard_replicas.groupBy("shard", "lane"))
        )
        duplicates = cogrouped.applyInArrow(probe_shard, "doc_id long, line long")
        return checkpoint(
            duplicates.groupBy("doc_id").agg(collect_list("line").alias("dropped"))
        )


def _build_probes(
    n_shards: int, min_characters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashed = hash_lines(batch["text"], min_characters)
        text_indices = hashed.text_numbers()
        locations = {
            "doc_id": batch["doc_id"].take(text_indices),
            "line": hashed.long_enough - hashed.bounds[text_indices],
        }
        yield pa.record_batch(
            {
                "shard": get_shard_ids(hashed.keys, n_shards),
                **keys_to_columns(hashed.keys),
                **locations,
            }
        )


def _drop_listed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        (lines, offsets), (line_numbers, dropped_offsets) = split_lines(
            batch["text"]
        ), flatten_lists(batch["dropped"])
        is_dropped = np.zeros(len(lines), bool)
        is_dropped[
            offsets[parent_indices(dropped_offsets)] + line_numbers.to_numpy()
        ] = True
        yield _kept(batch, lines, offsets, is_dropped)


def _kept(
    batch: pa.RecordBatch, lines: pa.Array, offsets: np.ndarray, is_dropped: np.ndarray
) -> pa.RecordBatch:
    n_lines = np.diff(offsets)
    n_dropped = segment_sums(is_dropped, offsets)
    filtered_texts = pc.binary_join(
        list_array(lines.filter(~is_dropped), sizes_to_offsets(n_lines - n_dropped)),
        "\n",
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_lines": n_lines,
            "n_dropped": n_dropped,
            "text": filtered_texts,
        }
    )
