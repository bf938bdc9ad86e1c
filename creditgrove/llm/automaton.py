"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training, with an arc for each token that followed it. State 0 is the empty history.
Any other token follows the failure arc, which backs off by dropping the oldest token of the history.

Each history uses the distribution of its backoff history ``h'`` as a Dirichlet prior (MacKay and Peto, 1995) of strength
``m``: ``P(w | h) = (c(hw) + m P(w | h')) / (c(h) + m)``, so the failure arc has weight ``m / (c(h) + m)``.
Unigrams use add-k smoothing, ``(c + k) / (N + k (V + 1))``, which reserves probability mass for one unknown token.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from creditgrove.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    parent_indices_at,
    concat_ranges,
    subdivide_offsets,
)
from creditgrove.llm.count_exchange import Totals

# Traversal is vectorized over lanes of this many tokens, so long texts do not need extra iterations.
LANE_TOKENS = 128


class Smoothing(NamedTuple):
    """Smoothing parameters: the unigram add-k constant and the scaling of prior strength with history count.

    Frequent histories keep producing unseen tokens, so a constant strength would reserve too little mass for them.
    Witten-Bell smoothing uses the number of distinct successors; Heaps' law estimates that from the count alone.
    """

    added_count: float = 0.1
    prior_scale: float = 10.0
    prior_growth: float = 0.75

    def prior_strengths(self, history_counts: np.ndarray) -> np.ndarray:
        return self.prior_scale * np.maximum(history_counts, 1) ** self.prior_growth


class Tokens(NamedTuple):
    """64-bit token hashes for a batch of texts. Each text starts and ends with the same boundary token."""

    hashes: np.ndarray
    offsets: np.ndarray

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram end positions and keys for each length from 1 to ``order``, without crossing text boundaries."""
        keys = np.zeros(len(self.hashes), np.uint64)
        for history_len in range(order):
            keys = arc_key(np.roll(keys, 1), self.hashes)
            ends = concat_ranges(
                self.offsets[:-1] + history_len,
                np.maximum(np.diff(self.offsets) - history_len, 0),
            )
            yield ends, keys[ends]


def arc_key(history_keys: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    """Return the hash key of each (history, token) pair. The empty history has key 0."""
    return mix64(history_keys * GOLDEN_GAMMA + token_hashes)


class Automaton(NamedTuple):
    """An n-gram automaton weighted by log10 probabilities, with arcs sorted by their (state, token) key."""

    state_keys: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray
    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    unknown_weight: float
    order: int

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, following failure arcs as needed. Return the new states and the weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            lookup_keys = arc_key(self.state_keys[states[pending]], tokens[pending])
            arcs = np.searchsorted(self.arc_keys, lookup_keys)
            found = arcs < len(self.arc_keys)
            found[found] = self.arc_keys[arcs[found]] == lookup_keys[found]
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]

            weights[pending[states[pending] == 0]] += self.unknown_weight
            pending = pending[states[pending] != 0]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 probability of each text, scored from left to right.

        Each lane warms up its state on the preceding ``order - 1`` tokens, whose weights are ignored.
        """
        lane_offsets = subdivide_offsets(tokens.offsets, LANE_TOKENS)
        text_indices = parent_indices_at(tokens.offsets, lane_offsets[:-1])
        score_starts = np.maximum(lane_offsets[:-1], tokens.offsets[text_indices] + 1)
        positions = np.maximum(
            lane_offsets[:-1] - self.order + 1, tokens.offsets[text_indices]
        )
        states = np.zeros(len(text_indices), np.int64)
        log_probs = np.zeros(len(text_indices))
        active = np.arange(len(text_indices))
        while len(active):
            active_positions = positions[active]
            states[active], weights = self.step(
                states[active], tokens.hashes[active_positions]
            )
            log_probs[active] += weights * (active_positions >= score_starts[active])
            positions[active] += 1
            active = active[active_positions + 1 < lane_offsets[active + 1]]
        return np.bincount(text_indices, log_probs)


def unigram_probabilities(
    counts: np.ndarray | int, corpus: Totals, smoothing: Smoothing
) -> np.ndarray | float:
    """Return add-k smoothed unigram probabilities for the given counts."""
    return (counts + smoothing.added_count) / (
        corpus.grand_total + smoothing.added_count * (corpus.counted_keys + 1)
    )


def build_reachable_automaton(
    tokens: Tokens, ngram_counts: Sequence[Totals], smoothing: Smoothing
) -> Automaton:
    """Build the part of the automaton reachable by ``tokens``, from the counts of their distinct n-grams by length."""
    # Node 0 is the empty n-gram. The rest are ordered by length, then by key, matching ``ngram_counts``.
    counts = np.concatenate([[0], *(level.totals for level in ngram_counts)])
    keys = np.zeros(len(counts), np.uint64)
    backoff = np.zeros(len(counts), np.int32)
    probs = np.ones(len(counts))
    num_states = len(counts) - len(ngram_counts[-1].totals)
    strengths = smoothing.prior_strengths(counts[:num_states])
    normalizers = counts[:num_states] + strengths

    node_by_position = np.zeros(len(tokens.hashes), np.int32)
    nodes = slice(0, 1)
    for length, (ends, ngram_keys) in enumerate(tokens.grams(len(ngram_counts)), 1):
        unique_keys, inverse = np.unique(ngram_keys, return_inverse=True)
        nodes = slice(nodes.stop, nodes.stop + len(unique_keys))
        sample_ends = np.empty(len(unique_keys), np.int64)
        sample_ends[inverse] = ends
        keys[nodes], backoff[nodes] = unique_keys, node_by_position[sample_ends]
        if length == 1:
            probs[nodes] = unigram_probabilities(
                counts[nodes], ngram_counts[0], smoothing
            )
        else:
            history = node_by_position[sample_ends - 1]
            probs[nodes] = (
                counts[nodes] + strengths[history] * probs[backoff[nodes]]
            ) / normalizers[history]
        node_by_position[ends] = nodes.start + inverse

    # Highest-order n-grams have no state of their own, so their arcs point to the backoff state.
    arcs = np.flatnonzero(counts)
    arcs = arcs[np.argsort(keys[arcs], kind="stable")]
    return Automaton(
        state_keys=keys[:num_states],
        failure_targets=backoff[:num_states],
        failure_weights=np.log10(strengths / normalizers),
        arc_keys=keys[arcs],
        arc_targets=np.where(arcs < num_states, arcs, backoff[arcs]),
        arc_weights=np.log10(probs[arcs]),
        unknown_weight=float(
            np.log10(unigram_probabilities(0, ngram_counts[0], smoothing))
        ),
        order=len(ngram_counts),
    )
