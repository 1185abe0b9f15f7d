"""Tests for BPE and token files against the tokenizers library, and for the token file format."""

import io
import json
import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tablewise.llm.bpe import (
    SEPARATOR,
    Vocabulary,
    apply_merges,
    decoded,
    encode_documents,
)
from tablewise.llm.token_chunks import (
    ChunkEncoder,
    read_tokenizer,
    build_safe_split_table,
)
from tablewise.llm.token_files import read_token_files, write_token_files
from tablewise.llm.token_frames import FrameReader, FrameWriter
from tests.llm.corpora import documents, make_corpus_with_duplicates
from tests.support import assert_rows_equal, table

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,!'<|>aZ7é日🙂",
    "'s",
    "'ll",
    " the",
    "aaaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def forgetful_encoder():
    return ChunkEncoder(
        Vocabulary(read_tokenizer()).encode,
        build_safe_split_table(read_tokenizer()),
        max_bytes=2000,
    )


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def alternate_tokenizer_path():
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_library_for_arbitrary_text(library, forgetful_encoder, texts):
    [batch] = forgetful_encoder.encode_batches(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    assert batch["ids"].to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_apply_merges_matches_library_for_any_merge_order(seed):
    rng, tokens, pairs = random.Random(seed), ["a", "b"], set()
    while len(pairs) < 12:
        pairs.add(pair := tuple(rng.choices(tokens[:6], k=2)))
        tokens = list(dict.fromkeys([*tokens, "".join(pair)]))
    pairs, vocab = rng.sample(sorted(pairs), len(pairs)), {
        token: token_id for token_id, token in enumerate(tokens)
    }
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    words = ["".join(rng.choices("ab", k=rng.randrange(1, 20))) for _ in range(100)]
    symbols = [vocab.get(char, SEPARATOR) for char in f" {' '.join(words)} "]
    apply_merges(
        symbols, {merge[:2]: rank for rank, merge in enumerate(merges)}, merges
    )
    expected = [
        token.id for word in words for token in BPE(vocab, pairs).tokenize(word)
    ]
    assert [symbol for symbol in symbols if symbol != SEPARATOR] == expected


def test_encode_documents_round_trip(spark, library):
    corpus = make_corpus_with_duplicates(0)
    result_df = encode_documents(documents(spark, corpus)).withColumn(
        "text", decoded(col("ids"))
    )
    expected = [
        (doc_id, encode_token_ids(library, text), text or "")
        for doc_id, text in corpus.items()
    ]
    assert_rows_equal(result_df, expected)
    assert_rows_equal(
        encode_documents(documents(spark, corpus), round_trip=True), expected
    )


def test_decoding_matches_library_for_arbitrary_ids(spark, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(94, 256), 50_256, 60_000], k=8) for _ in range(300)
    ] + [list(range(50_257))]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    ids_df = table(
        spark, "n int, ids array<int>", enumerate([*id_lists, None, [None, -5, 64]])
    )
    assert_rows_equal(
        ids_df.select("n", decoded(col("ids"))), enumerate([*expected, "", "a"])
    )


def test_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(read_tokenizer(alternate_tokenizer_path()))


@pytest.mark.parametrize(("byte_level", "end_id"), [(True, 2), (False, 70_000)])
def test_reads_token_files_in_full_or_by_doc_id(spark, tmp_path, byte_level, end_id):
    config = json.loads(
        read_tokenizer(None if byte_level else alternate_tokenizer_path())
    )
    tokenizer = Tokenizer.from_str(json.dumps(config))
    corpus = dict(sorted(make_corpus_with_duplicates(1).items()))
    config["truncation"] = {
        "direction": "Right",
        "max_length": 5,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    token_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, corpus),
        token_dir,
        end_id,
        str(tmp_path / "tokenizer.json"),
        tokens_per_file=999,
    )

    ids = [[*encode_token_ids(tokenizer, text), end_id] for text in corpus.values()]
    expected = list(zip(corpus, accumulate(map(len, ids), initial=0), ids))
    # Simulate a partial file left by a failed task.
    Path(token_dir, "tokens-0000000000000000000-lost.zst").write_bytes(b"half a file")
    assert_rows_equal(read_token_files(spark, token_dir), expected)
    lookup_keys = [row[:1] for row in [*expected[::7], *expected[-3:], expected[0]]] + [
        (None,),
        (7777,),
    ]
    selected_df = read_token_files(
        spark, token_dir, table(spark, "doc_id long", lookup_keys)
    )
    assert_rows_equal(selected_df, [row for row in expected if row[:1] in lookup_keys])


@pytest.fixture
def token_file():
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream, width=2, level=1)
    for doc_id, ids in {4: [0x0101, 0x0202], 7: [0xABCD], 9: [5, 6, 7]}.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_standard_zstd_decompressor_reads_file_as_single_stream(token_file):
    stream = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(token_file), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(stream, "<u2").tolist() == [0x0101, 0x0202, 0xABCD, 5, 6, 7]


def test_corruption_is_detected_and_isolated_to_affected_document(token_file):
    # Inject synthetic corruption by changing one byte of document 7.
    reader = FrameReader(
        pa.BufferReader(token_file.replace(b"\xcd\xab", b"\xcd\xac", 1))
    )
    assert [ids.tolist() for ids in reader.documents(2, 3)] == [[5, 6, 7]]
    with pytest.raises(OSError, match="document 7 .* checksum"):
        reader.documents(0, 3)
    for truncated in (token_file[:-1], token_file[:4]):
        with pytest.raises(OSError):
            FrameReader(pa.BufferReader(truncated))


def test_token_files_support_relative_paths(spark, tmp_path):
    token_dir = os.path.relpath(tmp_path / "token files")
    write_token_files(documents(spark, ["", None]), token_dir, end_id=2)
    assert_rows_equal(read_token_files(spark, token_dir), [(0, 0, [2]), (1, 1, [2])])
