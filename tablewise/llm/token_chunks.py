"""Cached tokenization that encodes each distinct chunk of text only once per task.

A byte-level tokenizer never merges a word with the text before its leading whitespace or with trailing punctuation.
Texts can be split at these boundaries, and since most chunks repeat, most encoding work becomes a cache lookup.
"""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewise.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flat_bytes,
    flatten_lists,
    list_array,
    split_batches,
    text_slices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 40 << 20

# Takes texts and returns their concatenated token ids and the token count of each text.
EncodeFn = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]

_BEFORE, _BETWEEN = 1, 2
_SLICE_BYTES = 2 << 20
_ENCODE_BATCH_SIZE = 1 << 17
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as a JSON string. Defaults to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR.")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def is_plain_byte_level(config: Mapping) -> bool:
    """Check that a tokenizer config splits unmodified text using only the byte-level regex and plain added tokens."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def build_safe_split_table(tokenizer_json: str) -> np.ndarray:
    """Build a table of whether text can be split before or between each byte pair. Uncertain cases are never split."""
    config = json.loads(tokenizer_json)
    split_table = np.zeros((256, 256), np.uint8)
    if is_plain_byte_level(config):
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        word_starts = (
            set(range(0x21, 256))
            - set(_UNICODE_SPACE_LEAD_BYTES)
            - {token[0] for token in added_tokens}
        )
        split_table[np.ix_(list(string.whitespace.encode()), list(word_starts))] = (
            _BEFORE
        )
        split_table[
            np.ix_(
                list(string.ascii_letters.encode()),
                list(set(b".,;:!?") - set(b"".join(added_tokens))),
            )
        ] = _BETWEEN
    return split_table


class ChunkEncoder:
    """Caching wrapper that returns the same token ids as ``encode`` but calls it only for uncached chunks."""

    def __init__(
        self,
        encode: EncodeFn,
        split_table: np.ndarray,
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode = encode
        self._cuts = split_table.ravel()
        self._max_bytes = max_bytes
        self._forget()

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode rows of ``doc_id`` and ``text`` as rows of ``doc_id`` and ``ids``, preserving order."""
        for batch in split_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": self._ids_of(batch["text"])}
            )

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _ids_of(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flat_bytes(texts)
        split_types = np.zeros(len(data) + 1, np.uint8)
        split_types[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        split_types[text_offsets] = _BETWEEN
        is_boundary = split_types == _BETWEEN
        is_boundary[:-1] |= split_types[1:] == _BEFORE
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return list_array(ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)])

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, encoding and caching any cache misses."""
        if self._chunks.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        new_ids = []
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        for part in text_slices(misses, _ENCODE_BATCH_SIZE):
            ids, sizes = self._encode(_decode_chunks(misses[part]))
            new_ids.append(list_array(ids, sizes_to_offsets(sizes)))
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)


def pack_token_ids(id_lists: pa.Array) -> pa.Array:
    """Pack each list of token ids into a binary value of little-endian 32-bit integers."""
    ids, offsets = flatten_lists(id_lists)
    return binary_array(ids.to_numpy().astype("<i4", copy=False), 4 * offsets)


def _decode_chunks(chunks: pa.Array) -> list[str]:
    try:
        return chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    except pa.ArrowInvalid:
        return [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
