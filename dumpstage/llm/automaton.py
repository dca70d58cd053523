"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Every history is a state, and every n-gram seen in training is an arc from its history, weighted by
its log probability. A token without an arc follows the state's failure arc to the next shorter
history and adds the backoff weight (Allauzen, Mohri and Roark, "Generalized Algorithms for
Constructing Statistical Language Models", 2003).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from dumpstage.llm.arrays import lengths_to_offsets

# End-of-text token. Its state is also the start state of the next text.
END_TOKEN = 0
_EMPTY_HISTORY = 0
_LANE_TOKENS = 128


class NgramTable(NamedTuple):
    """The n-grams of one order. Unigram ``i`` is token ``i``, and unigrams have the empty history.

    ``history`` is the n-gram's prefix (last token removed) and ``shorter`` is its suffix (first
    token removed), both as indices into the next lower order's table. ``count`` is its frequency
    in the training corpus, and ``successors`` is the number of distinct tokens that follow it.
    """

    history: np.ndarray
    token: np.ndarray
    shorter: np.ndarray
    count: np.ndarray
    successors: np.ndarray | None = None


def unigram_probabilities(
    counts: np.ndarray, n_tokens: int, n_types: int
) -> np.ndarray:
    """Compute unigram probabilities with add-0.5 smoothing and one extra type for OOV tokens."""
    return (counts + 0.5) / (n_tokens + 0.5 * (n_types + 1))


class BackoffAutomaton:
    """An automaton built from n-gram tables, smoothed by interpolated absolute discounting."""

    def __init__(
        self,
        ngram_tables: Sequence[NgramTable],
        unigram_probs: np.ndarray,
        discount: float,
    ):
        self.order = len(ngram_tables)
        self.n_labels = len(unigram_probs)
        state_offsets = lengths_to_offsets(
            [1, *(len(ngrams.count) for ngrams in ngram_tables)]
        )
        start_state = state_offsets[1] + END_TOKEN if self.order > 1 else _EMPTY_HISTORY
        arc_keys, weights, targets = [], [], []
        failure_targets = [[_EMPTY_HISTORY]]
        failure_weights = [[0.0]]
        probs = unigram_probs
        history_count = None
        backoff = None
        for n, ngrams in enumerate(ngram_tables):
            if n:
                discounted_probs = (ngrams.count - discount) / history_count[
                    ngrams.history
                ]
                probs = (
                    discounted_probs + backoff[ngrams.history] * probs[ngrams.shorter]
                )
            target = state_offsets[n] + ngrams.shorter
            if n + 1 < self.order:
                history_count = np.maximum(ngrams.count, 1)
                backoff = np.where(
                    ngrams.successors, discount * ngrams.successors / history_count, 1
                )
                failure_targets.append(target)
                failure_weights.append(np.log10(backoff))
                target = np.arange(state_offsets[n + 1], state_offsets[n + 2])
            target[ngrams.token == END_TOKEN] = start_state
            # The empty history also has an arc for unknown tokens, so backoff always terminates.
            arc_indices = np.flatnonzero((ngrams.count > 0) | (n == 0))
            source = state_offsets[n] + ngrams.history[arc_indices]
            arc_keys.append(source * self.n_labels + ngrams.token[arc_indices])
            weights.append(np.log10(probs[arc_indices]))
            targets.append(target[arc_indices].astype(np.int32))
        self.arcs = pd.Index(np.concatenate(arc_keys))
        self.weights = np.concatenate(weights)
        self.targets = np.concatenate(targets)
        self.failure_targets = np.concatenate(failure_targets)
        self.failure_weights = np.concatenate(failure_weights)

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token, in place, and return the tokens' log10 probabilities."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_indices = self.arcs.get_indexer(
                states[pending] * self.n_labels + tokens[pending]
            )
            matched = pending[arc_indices >= 0]
            pending = pending[arc_indices < 0]
            arc_indices = arc_indices[arc_indices >= 0]
            log_probs[matched] += self.weights[arc_indices]
            states[matched] = self.targets[arc_indices]
            log_probs[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return log_probs

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return per-token log10 probabilities for concatenated texts, each ending in ``END_TOKEN``.

        The token stream is split into fixed-size lanes that are processed left to right in
        lockstep. A state depends only on the last ``order - 1`` tokens, so each lane first reads
        that much preceding context to reach its correct start state.
        """
        context_length = self.order - 1
        padded_tokens = np.pad(
            tokens,
            (context_length, -len(tokens) % _LANE_TOKENS),
            constant_values=END_TOKEN,
        )
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _EMPTY_HISTORY)
        log_probs = [
            self._advance(states, padded_tokens[lane_starts + i])
            for i in range(context_length + _LANE_TOKENS)
        ]
        return np.column_stack(log_probs[context_length:]).ravel()[: len(tokens)]
