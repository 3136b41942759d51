"""N-gram indexing and a weighted backoff automaton for a batch of texts.

A batch is a flat array of token ids in which ``END_TOKEN`` marks both the end of a text and the start of the next.
"""

from dataclasses import dataclass

import numpy as np

from curvewatch.llm.bits import mix_bits

END_TOKEN = 0
ROOT = 0
# Each batch is split into lanes of this many consecutive tokens, and scoring is vectorized across lanes.
LANE_TOKENS = 64


@dataclass(frozen=True)
class Ngrams:
    """A trie of distinct n-grams. ``ROOT`` is the empty n-gram, and ``levels[k]`` spans those of length k + 1.

    A node's ``history`` is its n-gram without the last ``token``, and its ``suffix`` is the n-gram without the
    first. Its ``key`` is a hash that is stable across batches, with a lowest bit of 0 only for unigrams.
    """

    key: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    token: np.ndarray
    count: np.ndarray
    levels: list[slice]


def count_ngrams(tokens: np.ndarray, order: int) -> int:
    """Count distinct n-grams of up to ``order`` tokens. This bounds the trie size far more cheaply than building it."""
    total = 0
    hashes = np.zeros(len(tokens), np.uint64)
    for _ in range(order):
        hashes = mix_bits(np.roll(hashes, 1) + tokens.astype(np.uint64) + 1)
        total += np.count_nonzero(np.diff(np.sort(hashes))) + 1
    return total


def index_ngrams(
    tokens: np.ndarray, token_hashes: np.ndarray, count_mask: np.ndarray, order: int
) -> Ngrams:
    """Build a trie of all n-grams of up to ``order`` tokens, counting occurrences that end within ``count_mask``."""
    vocab_size, levels = len(token_hashes), []
    keys = np.zeros(1, np.uint64)
    columns = [np.zeros((4, 1), np.int32)]
    node_ids = history_ids = np.full(len(tokens), ROOT)
    for length in range(1, order + 1):
        has_history = history_ids >= 0
        if length == 1:
            codes, inverse = np.arange(vocab_size), tokens
        else:
            codes, inverse = np.unique(
                history_ids[has_history] * vocab_size + tokens[has_history],
                return_inverse=True,
            )
        history, token = np.divmod(codes, vocab_size)
        suffix = np.empty(len(codes), np.int32)
        suffix[inverse] = node_ids[has_history]
        count = np.bincount(inverse[count_mask[has_history]], minlength=len(codes))
        columns.append(np.stack([history, suffix, token, count], dtype=np.int32))
        levels.append(slice(len(keys), len(keys) + len(codes)))
        hashes = mix_bits(keys[history] + token_hashes[token])
        keys = np.concatenate([keys, hashes << 1 | np.uint64(length > 1)])

        node_ids = np.full(len(tokens), -1)
        node_ids[has_history] = levels[-1].start + inverse
        history_ids = np.roll(
            node_ids if length == 1 else np.where(tokens == END_TOKEN, -1, node_ids), 1
        )
    return Ngrams(keys, *np.concatenate(columns, axis=1), levels)


class BackoffAutomaton:
    """An n-gram model with observed histories as states, observed n-grams as arcs, and failure arcs for backoff.

    A history seen c times assigns ``smoothing / (smoothing + sqrt(c))`` of its probability mass to the next
    shorter history and distributes the rest over its successors by count. This is Witten-Bell interpolation
    with the number of distinct successors estimated by Heaps' law, which avoids collecting all successors of
    a frequent word in one place. The root has an arc for every token, weighted by ``unigram_probs``.
    """

    def __init__(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        smoothing: float,
    ):
        self._width = len(unigram_probs)
        self._order = len(ngrams.levels)
        backoff = smoothing / (smoothing + np.sqrt(counts))
        probability = np.ones(len(counts))
        target = np.full(len(counts), ROOT, np.int32)
        for length, level in enumerate(ngrams.levels, start=1):
            history = ngrams.history[level]
            suffix = ngrams.suffix[level]
            discounted = (
                (1 - backoff[history]) * counts[level] / np.maximum(counts[history], 1)
            )
            probability[level] = (
                unigram_probs
                if length == 1
                else discounted + backoff[history] * probability[suffix]
            )
            is_state = (
                (length < self._order)
                & (counts[level] > 0)
                & ((length == 1) | (ngrams.token[level] != END_TOKEN))
            )
            target[level] = np.where(
                is_state, np.arange(level.start, level.stop), target[suffix]
            )

        is_arc = counts > 0
        is_arc[ngrams.levels[0]] = True
        self._arc_code = (
            ngrams.history[is_arc].astype(np.int64) * self._width + ngrams.token[is_arc]
        )
        self._arc_target = target[is_arc]
        self._arc_weight = np.log10(probability[is_arc])
        self._failure_target = ngrams.suffix
        self._failure_weight = np.log10(backoff)

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        A state depends only on the last ``order - 1`` tokens, so each lane replays that overlap to recover
        the previous lane's final state. The cost is independent of the length of individual texts.
        """
        overlap = self._order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % LANE_TOKENS), constant_values=END_TOKEN
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + LANE_TOKENS)[
            ::LANE_TOKENS
        ]
        states = np.full(len(lanes), ROOT)
        weights = [
            self._advance(states, step_tokens)
            for step_tokens in np.ascontiguousarray(lanes.T)
        ]
        return np.transpose(weights[overlap:]).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until its token matches. Return the path weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            # Sort the lookups to improve the cache locality of the binary search.
            pending = pending[
                np.argsort(states[pending] * self._width + tokens[pending])
            ]
            current_states = states[pending]
            code = current_states * self._width + tokens[pending]
            arc = np.searchsorted(self._arc_code, code, side="right") - 1
            matched = self._arc_code[arc] == code
            weights[pending] += np.where(
                matched, self._arc_weight[arc], self._failure_weight[current_states]
            )
            states[pending] = np.where(
                matched, self._arc_target[arc], self._failure_target[current_states]
            )
            pending = pending[~matched]
        return weights
