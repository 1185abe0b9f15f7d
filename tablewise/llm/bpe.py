"""Byte-level BPE using an inverted index of pair occurrences.

Each task concatenates the distinct pre-tokens of its texts and indexes the positions of every mergeable pair of
adjacent symbols. Merges are applied in ascending rank order, each to all of its positions at once, and the two pairs
created by a merge are added to the index. This avoids scanning each pre-token for its best pair.
"""

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tablewise.llm.arrays import flat_bytes, flatten_lists, slices_by_size, segment_sums
from tablewise.llm.documents import select_text_columns
from tablewise.llm.token_chunks import (
    ChunkEncoder,
    is_plain_byte_level,
    pack_token_ids,
    read_tokenizer,
    build_safe_split_table,
)

# Sentinel that separates pre-tokens and replaces any symbol merged into its left neighbour.
SEPARATOR = -1

# Bytes that a byte-level vocabulary maps to their own code points. The rest map, in order, to code points from 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNSUPPORTED_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_DECODE_BATCH_SIZE = 1 << 20


def apply_merges(
    symbols: list[int], ranks: Mapping[tuple[int, int], int], merges: Sequence[tuple]
) -> None:
    """Apply BPE merges to ``symbols`` in place. Each pre-token must have a ``SEPARATOR`` on both sides.

    ``merges`` holds the left, right and merged symbol for each rank, and ``ranks`` maps each pair to its rank.
    """
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols) - 1))
    positions_by_rank = defaultdict(list)
    for position, rank in enumerate(map(ranks.get, zip(symbols, symbols[1:]))):
        if rank is not None:
            positions_by_rank[rank].append(position)
    rank_heap = sorted(positions_by_rank)

    while rank_heap:
        rank = rank_heap[0]
        left, right, merged = merges[rank]
        positions = positions_by_rank[rank]
        positions.sort(reverse=True)
        # If a merge creates a pair with a lower rank, process that rank first and resume this one later.
        while positions and rank_heap[0] == rank:
            position = positions.pop()
            right_pos = next_pos[position]
            if symbols[position] != left or symbols[right_pos] != right:
                continue
            before = prev_pos[position]
            after = next_pos[right_pos]
            symbols[position], symbols[right_pos] = merged, SEPARATOR
            next_pos[position], prev_pos[after] = after, position
            for start, pair in (
                (before, (symbols[before], merged)),
                (position, (merged, symbols[after])),
            ):
                if (new_rank := ranks.get(pair)) is not None:
                    if new_rank not in positions_by_rank:
                        heapq.heappush(rank_heap, new_rank)
                    positions_by_rank[new_rank].append(start)
        if rank_heap[0] == rank:
            del positions_by_rank[heapq.heappop(rank_heap)]


class Vocabulary:
    """Tokens and merge rules loaded from a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = json.loads(tokenizer_json)
        model = tokenizer["model"]
        if (
            model["type"] != "BPE"
            or not is_plain_byte_level(tokenizer)
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        self._ids = model["vocab"]
        self._added = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = [
            (self._ids[left], self._ids[right], self._ids[left + right])
            for left, right in pairs
        ]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(self._merges)}

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Added tokens map to their own ids."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        token_to_id = self._ids.__getitem__
        added_tokens = sorted(self._added, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        ).split
        symbols, offsets = [SEPARATOR], [0]
        for text in texts:
            for part in split_on_added_tokens(text):
                if part in self._added:
                    symbols += (self._added[part], SEPARATOR)
                    continue
                for pre_token, _ in pre_tokenize(part):
                    symbols += map(token_to_id, pre_token)
                    symbols.append(SEPARATOR)
            offsets.append(len(symbols))
        apply_merges(symbols, self._ranks, self._merges)
        merged = np.array(symbols, np.int32)
        return merged[merged != SEPARATOR], segment_sums(
            merged != SEPARATOR, np.array(offsets)
        )

    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by id, followed by one empty entry."""
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {256 + index: byte for index, byte in enumerate(non_printable)}
        bytes_by_id = {
            token_id: (
                token.encode()
                if token in self._added
                else token.translate(byte_decoder).encode("latin-1")
            )
            for token, token_id in (self._ids | self._added).items()
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.large_binary(),
        )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the tokenizers library with no special tokens added.

    ``packed`` serializes the ids with ``pack_token_ids``. ``round_trip`` adds the ``decoded`` text in the same pass.

    Null or empty text produces no tokens, and long text is not truncated. Each input row produces one output row,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input produces empty
    output. Documents are encoded independently.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    vocabulary = Vocabulary(tokenizer_json)
    split_table = build_safe_split_table(tokenizer_json)
    token_bytes = vocabulary.spellings() if round_trip else None

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ChunkEncoder(vocabulary.encode, split_table).encode_batches(
            batches
        ):
            ids = batch["ids"]
            encoded = (
                batch.set_column(1, "ids", pack_token_ids(ids)) if packed else batch
            )
            yield (
                encoded.append_column("decoded", _decode_tokens(ids, token_bytes))
                if round_trip
                else encoded
            )

    schema_fields = [
        "doc_id long",
        "ids binary" if packed else "ids array<int>",
        *(["decoded string"] if round_trip else []),
    ]
    return select_text_columns(docs).mapInArrow(encode, ", ".join(schema_fields))


def decoded(ids: Column, tokenizer_path: str | None = None) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    token_bytes = Vocabulary(read_tokenizer(tokenizer_path)).spellings()

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        slices = slices_by_size(np.diff(flatten_lists(id_lists)[1]), _DECODE_BATCH_SIZE)
        return pa.chunked_array(
            [_decode_tokens(id_lists[row_slice], token_bytes) for row_slice in slices],
            pa.string(),
        ).combine_chunks()

    return decode(ids)


def _decode_tokens(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(id_lists)
    ids = values.fill_null(SEPARATOR).to_numpy()
    empty_id = len(token_bytes) - 1
    data, token_offsets = flat_bytes(
        token_bytes.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
    )
    text_offsets = token_offsets[offsets].tolist()
    return pa.array(
        [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ],
        pa.string(),
    )
