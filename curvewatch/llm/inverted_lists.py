"""Task-local inverted index for counting collisions between a query signature and each signature in a block."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

_LIST_BATCH_SIZE = 24
_INITIAL_CANDIDATES = 8


class InvertedIndex:
    """Maps each key to a sorted posting list of the indices of the signatures that contain it.

    Searches split the posting lists by length, following Li, Lu and Lu (2008). A signature in t of n lists must be
    in one of the n - t + 1 shortest, so only that prefix is merged. The long lists are never scanned: they are
    probed for each candidate by binary search, and candidates that can no longer reach t are pruned.
    """

    def __init__(self, signatures: Sequence[np.ndarray]):
        self._size = len(signatures)
        self._keys, list_ids, self._lengths = np.unique(
            np.hstack(signatures), return_inverse=True, return_counts=True
        )
        signature_ids = np.repeat(
            np.arange(self._size), [len(keys) for keys in signatures]
        )
        self._postings = np.sort(list_ids * self._size + signature_ids)
        self._owners = self._postings % self._size
        self._starts = np.cumsum(self._lengths) - self._lengths

    def matches(
        self,
        keys: np.ndarray,
        threshold: int,
        predicate: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[int]:
        """Yield the indices of signatures that satisfy ``predicate`` and share at least ``threshold`` of the keys.

        Candidates are verified in batches of increasing size, most likely first. ``predicate`` is re-evaluated
        between batches, so a caller can exclude a cluster of near-duplicates after its first match and avoid
        verifying the rest.
        """
        positions = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        list_ids = positions[self._keys[positions] == keys]
        if len(list_ids) < threshold:
            return
        prefix, suffix = np.split(
            list_ids[np.argsort(self._lengths[list_ids])],
            [len(list_ids) - threshold + 1],
        )
        counts = self._merge(prefix)
        candidates = np.flatnonzero(counts)
        batch_size = _INITIAL_CANDIDATES
        while len(candidates := candidates[predicate(candidates)]):
            batch, candidates = np.split(
                candidates[np.argsort(-counts[candidates], kind="stable")], [batch_size]
            )
            yield from self._skip_through(
                suffix, batch, counts[batch], threshold
            ).tolist()
            batch_size *= _INITIAL_CANDIDATES

    def _merge(self, list_ids: np.ndarray) -> np.ndarray:
        lengths = self._lengths[list_ids]
        offsets = np.repeat(
            self._starts[list_ids] - np.cumsum(lengths) + lengths, lengths
        )
        return np.bincount(self._owners[np.arange(len(offsets)) + offsets])

    def _skip_through(
        self,
        list_ids: np.ndarray,
        candidates: np.ndarray,
        counts: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        while len(list_ids) and len(candidates):
            probes = list_ids[:_LIST_BATCH_SIZE, None] * self._size + candidates
            list_ids = list_ids[_LIST_BATCH_SIZE:]
            found = (
                self._postings.take(
                    np.searchsorted(self._postings, probes), mode="clip"
                )
                == probes
            )
            counts = counts + found.sum(axis=0)
            can_reach_threshold = counts + len(list_ids) >= threshold
            candidates = candidates[can_reach_threshold]
            counts = counts[can_reach_threshold]
        return candidates
