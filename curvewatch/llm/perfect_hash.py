"""Minimal perfect hashing: map n distinct keys to slots 0 to n - 1 so their values can be stored in flat arrays."""

import numpy as np

from curvewatch.llm.bits import mix_bits

ABSENT = -1
_CELLS_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash over the distinct rows of a 2D array of 64-bit integers (Limasset et al., 2017).

    Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys are rehashed into
    a smaller array at the next level. A key's slot is its rank: the number of set bits before its own. Unknown
    keys can also map to a slot, so each slot stores its key and every lookup is verified against it.
    """

    def __init__(self, keys: np.ndarray):
        sorted_keys = keys[np.lexsort(keys.T)]
        distinct_keys = np.concatenate(
            [
                sorted_keys[:1],
                sorted_keys[1:][(sorted_keys[1:] != sorted_keys[:-1]).any(axis=1)],
            ]
        )
        self._levels, pending_keys = [], distinct_keys
        while len(pending_keys):
            n_words = -(-_CELLS_PER_KEY * len(pending_keys) // 64)
            cells = _hash_to_cells(pending_keys, len(self._levels), n_words)
            has_single_key = np.bincount(cells, minlength=64 * n_words) == 1
            words = np.packbits(has_single_key, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (
                    words,
                    len(distinct_keys)
                    - len(pending_keys)
                    + np.cumsum(popcounts)
                    - popcounts,
                )
            )
            pending_keys = pending_keys[~has_single_key[cells]]
        self.keys = np.empty_like(distinct_keys)
        self.keys[self._unverified(distinct_keys)] = distinct_keys

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or ``ABSENT`` for keys that are not in the table."""
        slots = self._unverified(keys)
        candidates = np.flatnonzero(slots != ABSENT)
        slots[
            candidates[(self.keys[slots[candidates]] != keys[candidates]).any(axis=1)]
        ] = ABSENT
        return slots

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), ABSENT)
        pending_indices = np.arange(len(keys))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word_index, bit_index = np.divmod(
                _hash_to_cells(keys[pending_indices], level, len(words)), 64
            )
            prefix_bits = words[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending_indices[is_set]] = (
                rank_offsets[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending_indices = pending_indices[~is_set]
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix_bits(np.full(len(keys), level + 1, np.uint64))
    for key_column in keys.T:
        hashes = mix_bits(hashes ^ key_column.astype(np.uint64))
    return (hashes % np.uint64(64 * n_words)).astype(np.int64)
