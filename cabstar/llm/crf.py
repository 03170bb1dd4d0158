"""A linear-chain conditional random field whose observations are sets of named features.

Computation is vectorized across the sequences in a batch, so Python loops iterate over time steps
rather than individual items.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

from cabstar.llm.fitting import minimize

# An observation sequence: one list of feature names per position.
Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class Crf:
    """A fitted linear-chain CRF.

    `emissions` has one row per feature, plus a final row of zeros for unknown features.
    `transitions` holds the state-to-state transition scores. Its extra last row and column
    represent the start and the end of a sequence.
    """

    features: Mapping[str, int]
    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: Sequence[Chain]) -> list[np.ndarray]:
        """Return the Viterbi path for each sequence. Ties resolve to the lower state index."""
        batch = _Batch(sequences, self.features)
        best_scores = batch.scores(self.emissions, self.transitions)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for indices in batch.steps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions[:-1, :-1]
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        states = best_scores.argmax(axis=1)
        for indices in reversed(batch.steps):
            states[indices - 1] = backpointers[indices, states[indices]]
        return np.split(states, batch.ends)[:-1]


def fit_crf(
    sequences: Sequence[Chain],
    labels: Sequence[Sequence[int]],
    num_states: int,
    l2_penalty: float = 0.3,
    max_iter: int = 80,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood of the labels."""
    feature_names = sorted(
        {name for sequence in sequences for item in sequence for name in item}
    )
    features = {name: index for index, name in enumerate(feature_names)}
    batch = _Batch(sequences, features)
    one_hot = np.eye(num_states)[list(chain.from_iterable(labels))]
    next_indices = np.concatenate([np.arange(0), *batch.steps])
    observed = batch.counts(
        one_hot, one_hot[next_indices - 1].T @ one_hot[next_indices]
    )

    def unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        emissions, transitions = np.split(weights, [(len(features) + 1) * num_states])
        return emissions.reshape(-1, num_states), transitions.reshape(
            num_states + 1, -1
        )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, expected = batch.expectations(*unpack_weights(weights))
        loss = log_partition - weights @ observed + l2_penalty * weights @ weights / 2
        return loss, expected - observed + l2_penalty * weights

    return Crf(
        features, *unpack_weights(minimize(loss_and_gradient, len(observed), max_iter))
    )


class _Batch:
    """Concatenated sequences. `steps` holds the item indices at each time step after the first."""

    def __init__(self, sequences: Sequence[Chain], features: Mapping[str, int]):
        items = list(chain.from_iterable(sequences))
        feature_ids = map(
            features.get, chain.from_iterable(items), repeat(len(features))
        )
        self.feature = np.fromiter(feature_ids, np.int64)
        self.item = np.repeat(np.arange(len(items)), [len(item) for item in items])
        self.size = len(items)
        self.width = len(features) + 1
        lengths = np.array([len(sequence) for sequence in sequences], np.int64)
        self.ends = np.cumsum(lengths)
        self.first, self.last = (self.ends - lengths)[lengths > 0], self.ends[
            lengths > 0
        ] - 1
        positions = np.arange(self.size) - np.repeat(self.ends - lengths, lengths)
        by_position = np.argsort(positions, kind="stable")
        self.steps = np.split(by_position, np.cumsum(np.bincount(positions)))[1:-1]

    def scores(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        columns = [
            np.bincount(self.item, state[self.feature], self.size)
            for state in emissions.T
        ]
        scores = np.stack(columns, axis=1, dtype=np.float64)
        scores[self.first] += transitions[-1, :-1]
        scores[self.last] += transitions[:-1, -1]
        return scores

    def counts(
        self, marginals: np.ndarray, transition_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count for each weight, given the per-item state marginals."""
        emitted = [
            np.bincount(self.feature, state[self.item], self.width)
            for state in marginals.T
        ]
        transitions = np.pad(transition_counts, (0, 1))
        transitions[-1, :-1] = marginals[self.first].sum(axis=0)
        transitions[:-1, -1] = marginals[self.last].sum(axis=0)
        return np.concatenate([np.stack(emitted, axis=1).ravel(), transitions.ravel()])

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the log partition function and expected `counts` by scaled forward-backward."""
        scores = self.scores(emissions, transitions)
        exp_transitions = np.exp(transitions[:-1, :-1])
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores)
        scale = exp_scores.sum(axis=1, keepdims=True)
        alpha = exp_scores / scale
        beta = np.ones_like(exp_scores)
        pair_sums = np.zeros_like(exp_transitions)
        for indices in self.steps:
            unscaled_alpha = alpha[indices - 1] @ exp_transitions * exp_scores[indices]
            scale[indices] = unscaled_alpha.sum(axis=1, keepdims=True)
            alpha[indices] = unscaled_alpha / scale[indices]
        for indices in reversed(self.steps):
            weighted_beta = exp_scores[indices] * beta[indices] / scale[indices]
            beta[indices - 1] = weighted_beta @ exp_transitions.T
            pair_sums += alpha[indices - 1].T @ weighted_beta
        return np.sum(np.log(scale) + max_scores), self.counts(
            alpha * beta, pair_sums * exp_transitions
        )
