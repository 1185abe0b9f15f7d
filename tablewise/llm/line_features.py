"""Per-line features for the quality classifier. They describe a line's structure, not its vocabulary."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewise.llm.arrays import TokenizedWords, mix64, parent_indices, segment_sums

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@\\^_`{|}~",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "short_words",
    "stutters",
    "distinct_words",
    "ends_sentence",
    "repeats_line",
)

_SHORT_WORD_BYTES = 3
_MAX_WORD_BYTES = 20


class LineFeatures(NamedTuple):
    """The ``FEATURES``, start and end byte positions, and per-text offsets of the lines with at least one word."""

    features: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute the features of each non-blank line in the texts. All features range from 0 to about 1."""
    words = TokenizedWords(texts)
    line_breaks = np.union1d(np.flatnonzero(words.data == ord("\n")), words.byte_bounds)
    line_offsets = np.unique(np.searchsorted(words.starts, line_breaks))
    line_ids = parent_indices(line_offsets)
    n_words = np.diff(line_offsets)
    starts = words.starts[line_offsets[:-1]]
    ends = words.ends[line_offsets[1:] - 1]
    text_offsets = np.searchsorted(line_offsets[:-1], words.bounds)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    n_bytes = segment_sums(word_lengths, line_offsets)

    def sqrt_byte_fraction(characters: str) -> np.ndarray:
        return np.sqrt(
            segment_sums(
                _byte_lookup_table(characters)[words.data],
                np.append(starts, len(words.data)),
            )
            / n_bytes
        )

    line_word_keys = hashes + mix64(line_ids)
    line_hashes = segment_sums(
        mix64(
            hashes
            + (np.arange(len(line_ids)) - line_offsets[line_ids]).astype(np.uint64)
        ),
        line_offsets,
        np.uint64,
    )
    features = {
        **{
            name: sqrt_byte_fraction(characters)
            for name, characters in _CHARACTER_CLASSES.items()
        },
        "words": np.minimum(np.log10(n_words) / 2, 1),
        "word_length": np.minimum(n_bytes / n_words / _MAX_WORD_BYTES, 1),
        "short_words": segment_sums(word_lengths <= _SHORT_WORD_BYTES, line_offsets)
        / n_words,
        "stutters": segment_sums(
            np.diff(line_word_keys, prepend=np.uint64(0)) == 0, line_offsets
        )
        / n_words,
        "distinct_words": segment_sums(
            _is_first_occurrence(line_word_keys), line_offsets
        )
        / n_words,
        "ends_sentence": _byte_lookup_table(".!?")[words.data[ends - 1]],
        "repeats_line": ~_is_first_occurrence(
            line_hashes + mix64(parent_indices(text_offsets))
        ),
    }
    text_starts = words.byte_bounds[parent_indices(text_offsets)]
    return LineFeatures(
        np.column_stack([features[name] for name in FEATURES]),
        starts - text_starts,
        ends - text_starts,
        text_offsets,
    )


def add_neighbour_features(
    features: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Concatenate a bias term and features for the current, previous and next lines, zero-padded at text boundaries."""
    current = np.column_stack([np.ones(len(features)), features])
    previous = np.zeros_like(current)
    following = np.zeros_like(current)
    lines_with_next = np.flatnonzero(np.diff(parent_indices(text_offsets)) == 0)
    previous[lines_with_next + 1], following[lines_with_next] = (
        current[lines_with_next],
        current[lines_with_next + 1],
    )
    return np.hstack([current, previous, following])


def _byte_lookup_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(values), bool)
    is_first[np.unique(values, return_index=True)[1]] = True
    return is_first
