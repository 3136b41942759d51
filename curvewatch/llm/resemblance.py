"""Shingle-based Jaccard similarity for near-duplicate detection, and the MinHash signatures that estimate it."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import accumulate, islice

import numpy as np
import xxhash

from curvewatch.llm.bits import mix_bits

_COORDINATE_BITS = 8
_SHINGLE_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class MinHashSimilarity:
    """Treat texts as near duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Their signatures then match in each of ``n_coordinates`` with at least that probability. A pair exactly at the
    threshold falls below ``min_matches`` with probability at most ``miss_rate``, and more similar pairs far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "a shingle needs a word, and threshold and miss_rate must lie between 0 and 1"
            )
        if not 0 < self.n_coordinates <= 1 << _COORDINATE_BITS or self.min_matches < 1:
            raise ValueError(
                f"n_coordinates must suffice for the miss rate, and be at most {1 << _COORDINATE_BITS}"
            )

    @cached_property
    def min_matches(self) -> int:
        """The highest cutoff on matching coordinates that stays within ``miss_rate``, from the binomial CDF."""
        n, p = self.n_coordinates, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def shingles(self, data: bytes) -> set[bytes]:
        """Return the distinct word n-grams, with ASCII letters lowercased.

        A text shorter than ``shingle_words`` yields a single shingle, and a text with no words yields none.
        """
        words = data.lower().split()
        shifted_words = (
            islice(words, start, None)
            for start in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted_words)))

    def holds(self, n_common: int, n_left: int, n_right: int) -> bool:
        """Check whether sets of these sizes meet the Jaccard threshold. Integer arithmetic ensures exact ties pass."""
        numerator, denominator = self._ratio
        return denominator * n_common >= numerator * (n_left + n_right - n_common)

    def sign(self, data: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the size, digest and MinHash signature of a text's shingle set, or ``(0, None, None)`` if it is empty.

        The signature has one 64-bit key per coordinate, which packs the coordinate's index and its MinHash value.
        """
        hashes = np.sort(
            np.fromiter(map(xxhash.xxh3_64_intdigest, self.shingles(data)), np.uint64)
        )
        if not len(hashes):
            return 0, None, None
        batches = (
            hashes[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        )
        min_hashes = reduce(
            lambda acc, batch: self._firsts(np.concatenate([np.sort(acc), batch])),
            batches,
            hashes[:0],
        )
        keys = min_hashes << _COORDINATE_BITS | np.arange(
            self.n_coordinates, dtype=np.uint64
        )
        return len(hashes), xxhash.xxh3_128_digest(hashes), keys.astype("<u8").tobytes()

    def _firsts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the hash that ranks lowest under each coordinate's permutation.

        Each coordinate permutes the lower 32 bits with an odd multiplier. Ties are broken by the smaller hash.
        """
        return hashes[
            np.multiply.outer(self._multipliers, hashes.astype(np.uint32)).argmin(
                axis=1
            )
        ]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seed_hash = np.uint64(xxhash.xxh3_64_intdigest(str(self.seed).encode()))
        return (
            mix_bits(seed_hash + np.arange(self.n_coordinates, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()
