"""Encode a corpus as dictionary-encoded blocks, a sharded vocabulary, and a routing table between them.

A block is a few megabytes of text whose distinct tokens get block-local ids in hash order. Each shard owns one hash
range. A route maps a block's token ids, starting at ``first``, to ``slots`` in a shard. Per-token data is therefore
shuffled in arrays, once per block that uses the token. This bounds the skew from frequent tokens, while even the
rarest token gets its own slot.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewise.llm.arrays import (
    TokenizedWords,
    binary_array,
    sizes_to_offsets,
    flat_bytes,
    flatten_lists,
    list_array,
    slices_by_size,
    ranges,
    run_offsets,
    split_batches,
    string_hashes,
)
from tablewise.session import target_parallelism

_SYMBOL_DTYPE = np.dtype("<u4")
_SYMBOLS_PER_ROW = 400_000
_TOKENS_PER_ROW = 1 << 16
_BLOCK_SCHEMA = """
    block long, trains boolean, doc_ids array<long>, sizes array<long>, symbols binary,
    first long, tokens array<binary>, counts array<long>"""
_REQUEST_SCHEMA = "shard long, block long, trains boolean, first long, tokens array<binary>, counts array<long>"
_SHARD_SCHEMA = "shard long, block long, trains boolean, first long, slots binary, counts binary, hashes binary"


@dataclass(frozen=True)
class EncodedCorpus:
    """``sequences`` holds the rows for ``unpack_sequences``; ``shards`` holds training ``counts`` and ``hashes``."""

    sequences: DataFrame
    routes: DataFrame
    shards: DataFrame


def encode_corpus(
    corpus: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    block_tokens: int,
    shard_tokens: int,
) -> EncodedCorpus:
    """Encode ``doc_id``, ``text`` and ``trains``. Each text becomes ASCII-lowercased words plus an empty end token."""
    # Coalesce so that small files don't produce small blocks, which have a higher proportion of distinct tokens.
    n_partitions = target_parallelism(corpus.sparkSession)
    blocks = materialize(
        map_rows(
            corpus.coalesce(n_partitions), partial(_blocks, block_tokens), _BLOCK_SCHEMA
        )
    )
    block_vocabs = blocks.where("first IS NOT NULL").drop("doc_ids", "sizes", "symbols")
    n_distinct = (
        block_vocabs.select(explode("tokens"))
        .agg(approx_count_distinct("col"))
        .first()[0]
    )
    n_shards = max(n_distinct // shard_tokens + 1, n_partitions)
    sharded = materialize(
        map_groups(
            map_rows(
                block_vocabs, partial(_build_shard_requests, n_shards), _REQUEST_SCHEMA
            ),
            ["shard"],
            _place,
            _SHARD_SCHEMA,
        )
    )
    return EncodedCorpus(
        sequences=blocks.where("first IS NULL").drop("first", "tokens", "counts"),
        routes=sharded.where("block IS NOT NULL").drop("counts", "hashes"),
        shards=sharded.where("block IS NULL").select("shard", "counts", "hashes"),
    )


def unpack_sequences(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decode one row of similar-length texts into a ragged array (values and offsets) of block-local token ids."""
    byte_planes = np.frombuffer(zstandard.decompress(row["symbols"]), np.uint8).reshape(
        _SYMBOL_DTYPE.itemsize, -1
    )
    return np.ascontiguousarray(byte_planes.T).view(_SYMBOL_DTYPE).ravel().astype(
        np.intp
    ), sizes_to_offsets(row["sizes"])


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of columns. Missing columns are filled with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(columns: dict) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        return pa.record_batch(
            {
                field.name: columns.get(field.name, pa.nulls(n_rows))
                for field in arrow_schema
            }
        ).cast(arrow_schema)

    return df.mapInArrow(lambda batches: map(to_record_batch, func(batches)), schema)


def map_groups(
    df: DataFrame,
    sort_columns: list[str],
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``map_rows`` per group, grouping by the first of ``sort_columns`` and streaming rows in sorted order."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        keys = batch[sort_columns[0]].to_numpy()
        return (
            (int(keys[start]), batch[start:stop])
            for start, stop in pairwise(run_offsets(keys))
        )

    def apply_per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, group in groupby(
            (pair for batch in batches for pair in split_by_key(batch)),
            lambda pair: pair[0],
        ):
            yield from func(key, (batch for _, batch in group))

    return map_rows(
        df.repartition(sort_columns[0]).sortWithinPartitions(*sort_columns),
        apply_per_group,
        schema,
    )


def _tokenize(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = TokenizedWords(pc.ascii_lower(strings))
    data, offsets = flat_bytes(words.strings())
    ends = words.bounds[1:]
    return (
        binary_array(data, np.insert(offsets, ends, offsets[ends])),
        np.diff(words.bounds) + 1,
    )


def _blocks(block_tokens: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Encode training and non-training texts in separate blocks, so that training shuffles only training data."""
    buffers = {True: [], False: []}
    for batch in split_batches(batches):
        for is_training, buffer in buffers.items():
            if len(subset := batch.filter(pc.equal(batch["trains"], is_training))):
                buffer.append((subset["doc_id"].to_numpy(), *_tokenize(subset["text"])))
            if sum(len(tokens) for _, tokens, _ in buffer) >= block_tokens:
                yield from _encode_block(is_training, *zip(*buffer))
                buffer.clear()
    for is_training, buffer in buffers.items():
        yield from _encode_block(is_training, *zip(*buffer)) if buffer else []


def _encode_block(
    is_training: bool, doc_ids: tuple, tokens: tuple, sizes: tuple
) -> Iterator[dict]:
    """Dictionary-encode a block into sequence rows and vocabulary rows. The block id is its first ``doc_id``."""
    doc_ids, sizes = np.concatenate(doc_ids), np.concatenate(sizes)
    encoded = pa.chunked_array(tokens).dictionary_encode().chunks
    offsets = sizes_to_offsets(sizes)
    hash_order = np.argsort(string_hashes(encoded[-1].dictionary))
    vocab = encoded[-1].dictionary.take(hash_order)
    local_ids = np.argsort(hash_order).astype(_SYMBOL_DTYPE)
    symbols = np.concatenate([local_ids[part.indices.to_numpy()] for part in encoded])
    block_key = {"block": doc_ids[:1], "trains": [is_training]}
    counts = np.bincount(symbols)
    size_order = np.argsort(sizes)
    for doc_indices in (
        size_order[part] for part in slices_by_size(sizes[size_order], _SYMBOLS_PER_ROW)
    ):
        byte_planes = (
            symbols[ranges(offsets[doc_indices], sizes[doc_indices])]
            .view(np.uint8)
            .reshape(-1, _SYMBOL_DTYPE.itemsize)
            .T
        )
        compressed = zstandard.compress(byte_planes.tobytes(), 1)
        yield {
            **block_key,
            "doc_ids": [doc_ids[doc_indices]],
            "sizes": [sizes[doc_indices]],
            "symbols": [compressed],
        }
    for start in range(0, len(vocab), _TOKENS_PER_ROW):
        part = slice(start, start + _TOKENS_PER_ROW)
        token_list = list_array(vocab[part], sizes_to_offsets([len(counts[part])]))
        yield {
            **block_key,
            "first": [start],
            "tokens": token_list,
            "counts": [counts[part] * is_training],
        }


def _build_shard_requests(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        tokens = row["tokens"].flatten()
        shards = (
            (string_hashes(tokens) >> np.uint64(32)).astype(np.int64) * n_shards
        ) >> 32
        shard_offsets = run_offsets(shards)
        yield {
            "shard": shards[shard_offsets[:-1]],
            **{
                name: pa.repeat(row[name][0], len(shard_offsets) - 1)
                for name in ("block", "trains")
            },
            "first": row["first"][0].as_py() + shard_offsets[:-1],
            "tokens": list_array(tokens, shard_offsets),
            "counts": list_array(row["counts"].flatten(), shard_offsets),
        }


def _place(shard: int, requests: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Assign each new token in a shard's requests to the next free slot, and sum the counts per token."""
    vocab = pa.array([], pa.binary())
    counts = np.zeros(0, np.int64)
    for batch in requests:
        tokens, offsets = flatten_lists(batch["tokens"])
        encoded = pa.concat_arrays([vocab, tokens]).dictionary_encode()
        slots = encoded.indices.to_numpy()[len(vocab) :]
        vocab = encoded.dictionary
        counts = np.pad(counts, (0, len(vocab) - len(counts)))
        np.add.at(counts, slots, batch["counts"].flatten().to_numpy())
        route = {name: batch[name] for name in ("shard", "block", "trains", "first")}
        yield {**route, "slots": binary_array(slots, offsets * slots.itemsize)}
    yield {
        "shard": [shard],
        "counts": [counts.tobytes()],
        "hashes": [string_hashes(vocab).tobytes()],
    }
