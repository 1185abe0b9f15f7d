"""Minimal perfect hashing: map n known keys to slots 0 to n - 1 in about three bits per key, without storing the keys.

Keys are hashed into a bit array. Keys that do not collide set their bit, and the rest move on to a smaller array at the
next level (Limasset, Rizk, Chikhi and Peterlongo, 2017). A key's slot is its rank: the count of preceding set bits.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tablewise.llm.arrays import sizes_to_offsets, mix64

_BITS_PER_KEY = 1.5
# Distinct keys are all placed within a few dozen levels.
_MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, with its bit arrays packed into 64-bit ``words`` and their word offsets in ``levels``.

    Keys are 128-bit values, passed as rows of two unsigned integers.
    """

    words: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct keys. The result is independent of key order."""
        bit_arrays = []
        while len(keys):
            if len(bit_arrays) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            n_bits = 64 * (int(len(keys) * _BITS_PER_KEY) // 64 + 1)
            bit_indices = _bit_index(keys, len(bit_arrays), n_bits)
            is_singleton = np.bincount(bit_indices, minlength=n_bits) == 1
            bit_arrays.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[bit_indices]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *bit_arrays]),
            sizes_to_offsets([len(words) for words in bit_arrays]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key returns either -1 or a known key's slot (a false positive)."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, stop) in enumerate(pairwise(self.levels.tolist())):
            bit_indices = _bit_index(keys[pending], level, 64 * (stop - start))
            word_indices = start + (bit_indices >> 6)
            prefix_bits = self.words[word_indices] << (63 - (bit_indices & 63)).astype(
                np.uint64
            )
            is_set = prefix_bits >> np.uint64(63) == 1
            slots[pending[is_set]] = (
                self._set_before[word_indices[is_set]]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            if not len(pending := pending[~is_set]):
                break
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))


def _bit_index(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(n_bits)
    ).astype(np.int64)
