"""Detect periodic runs (consecutively repeated phrases) in text and collapse each to a single period.

A run is a span of words that is at least twice as long as its smallest period and cannot be extended on either side.
This is equivalent to a maximal pair whose distance (the period) is at most its length, so runs are derived directly
from ``maximal_pairs`` without word-by-word extension.

Every word in a run belongs to a short n-gram that repeats within the text. Suffix arrays cover only those words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewise.llm import spans
from tablewise.llm.arrays import (
    TokenizedWords,
    sizes_to_offsets,
    list_array,
    mix64,
    parent_indices,
    ranges,
    run_offsets,
    split_batches,
    window_hashes,
)
from tablewise.llm.documents import select_text_columns
from tablewise.llm.maximal_pairs import find_tandem_pairs

MIN_RUN_WORDS = 12

_RUN_FIELDS = ("start", "length", "period")
_COLLAPSED_SCHEMA = """
    doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long,
    text string"""


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Collapse every run of at least ``min_words`` words to its first period.

    Returns ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and the ``text`` with dropped words and their leading
    whitespace removed. Each run has a ``start`` (zero-based word index), ``length`` and ``period``, and runs are sorted
    by start, then period. Runs may overlap or nest, and all are detected on the original text.

    Null or empty text has no words and is returned as an empty string. Long texts are not truncated. Each input row
    produces one output row, including duplicates and null IDs. Other columns are ignored, and empty input produces
    empty output. Documents are processed independently.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words.")
    return select_text_columns(docs).mapInArrow(
        partial(_collapse_batches, min_words), _COLLAPSED_SCHEMA
    )


def _collapse_batches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedWords(batch["text"])
        word_to_doc = parent_indices(words.bounds)
        doc_indices = np.arange(len(batch) + 1)
        starts, lengths, periods = _find_runs(words, word_to_doc, min_words)
        runs = pa.StructArray.from_arrays(
            [starts - words.bounds[word_to_doc[starts]], lengths, periods], _RUN_FIELDS
        )
        span_docs, span_starts, span_stops = spans.merge(
            word_to_doc[starts], starts + periods, starts + lengths
        )
        byte_offsets = words.byte_bounds[span_docs]
        span_offsets = np.searchsorted(span_docs, doc_indices)
        dropped = spans.Spans(
            words.ends[span_starts - 1] - byte_offsets,
            words.ends[span_stops - 1] - byte_offsets,
            span_offsets,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "runs": list_array(runs, np.searchsorted(starts, words.bounds)),
                "n_dropped": np.diff(
                    sizes_to_offsets(span_stops - span_starts)[span_offsets]
                ),
                "text": spans.without(words.data, words.byte_bounds, dropped).view(
                    pa.string()
                ),
            }
        )


def _find_runs(
    words: TokenizedWords, word_to_doc: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts (batch-level word indices), lengths and periods of all runs, sorted by start, then period."""
    min_pair_length = (min_words + 1) // 2
    span_starts, span_stops = _find_repetitive_spans(
        words.hashes(), word_to_doc, min_pair_length
    )
    candidates = ranges(span_starts, span_stops - span_starts)
    span_offsets = sizes_to_offsets(span_stops - span_starts)
    # Hashes only select candidates. From here on, word IDs are collision-free and unique sentinels delimit the spans.
    word_ids = words.strings().take(candidates).dictionary_encode().indices.to_numpy()
    delimited_ids = np.insert(
        word_ids + len(span_offsets), span_offsets, np.arange(len(span_offsets))
    )
    starts, distances, pair_lengths = find_tandem_pairs(
        delimited_ids, min_pair_length
    ).T
    runs = np.column_stack(
        [
            np.insert(candidates, span_offsets, 0)[starts],
            distances + pair_lengths,
            distances,
        ]
    )
    # Deduplicate, since a run also matches itself at multiples of its period. For runs with the same start, the longer
    # one has the larger period, so sorting by length also sorts by period.
    runs = np.unique(runs[runs[:, 1] >= min_words], axis=0)
    return tuple(runs[run_offsets(runs[:, 0], runs[:, 1])[:-1]].T)


def _find_repetitive_spans(
    hashes: np.ndarray, word_to_doc: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of spans covered by n-grams that occur more than once in the same document."""
    ngram_hashes = window_hashes(hashes, ngram_size)
    starts = np.flatnonzero(
        word_to_doc[: len(ngram_hashes)] == word_to_doc[ngram_size - 1 :]
    )
    keys = ngram_hashes[starts] + mix64(word_to_doc[starts])
    order = np.argsort(keys)
    counts = np.diff(run_offsets(keys[order]))
    repeated_starts = starts[order[np.repeat(counts > 1, counts)]]
    return spans.merge(
        word_to_doc[repeated_starts], repeated_starts, repeated_starts + ngram_size
    )[1:]
