"""Text statistics used by the quality rules and the quality classifier."""

from functools import cached_property

import numpy as np

REPEAT_WINDOW = 8


class TextProfile:
    """Statistics for one UTF-8 text. Each is computed lazily, so unused ones cost nothing."""

    def __init__(self, data: bytes):
        self._data = data

    @cached_property
    def _words(self) -> list[bytes]:
        return self._data.split()

    @cached_property
    def _word_ids(self) -> np.ndarray:
        """Each word encoded as the index of its first occurrence."""
        return np.fromiter(
            map({}.setdefault, self._words, range(self.n_words)), np.int64, self.n_words
        )

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self._data.split(b"\n") if line.strip()]

    def _count_of(self, characters: bytes) -> int:
        return len(self._data) - len(self._data.translate(None, characters))

    @property
    def n_words(self) -> int:
        """Number of words, split on ASCII whitespace."""
        return len(self._words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self._data.decode(errors="replace")) - self._count_of(b" \t\n\v\f\r")

    @property
    def n_symbols(self) -> int:
        """Number of symbols typical of markup and spam."""
        return self._count_of(b"#*$%&|<>")

    @property
    def n_capitals(self) -> int:
        """Number of uppercase ASCII letters."""
        return self._count_of(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")

    @property
    def n_punctuation(self) -> int:
        """Number of punctuation marks that end a sentence or clause."""
        return self._count_of(b".,;:!?")

    @property
    def n_lines(self) -> int:
        """Number of non-blank lines."""
        return len(self._lines)

    @property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @property
    def n_reused_words(self) -> int:
        """Number of words that duplicate an earlier word."""
        return int(np.count_nonzero(self._word_ids != np.arange(self.n_words)))

    @property
    def n_top_reuses(self) -> int:
        """Number of occurrences of the most frequent word, excluding the first."""
        return int(np.bincount(self._word_ids).max(initial=1)) - 1

    @property
    def n_stutters(self) -> int:
        """Number of words that repeat the immediately preceding word."""
        return int(np.count_nonzero(self._word_ids[1:] == self._word_ids[:-1]))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by any repeated 8-gram, including its first occurrence."""
        ngram_ids, ngram_size = self._word_ids, 1
        while ngram_size < REPEAT_WINDOW:
            pair_keys = ngram_ids[:-ngram_size] * self.n_words + ngram_ids[ngram_size:]
            _, ngram_ids, counts = np.unique(
                pair_keys, return_inverse=True, return_counts=True
            )
            if len(counts) == len(ngram_ids):
                return 0
            ngram_size *= 2
        starts = np.flatnonzero(counts[ngram_ids] > 1)
        return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
