"""A binary linear-chain conditional random field (Lafferty et al., ICML 2001)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lotwise.llm import buffers

_STEPS, _LEARNING_RATE, _PENALTY = 120, 0.15, 0.3

# The active feature names at each position of a chain.
Chain = Sequence[Sequence[str]]


class ChainModel(NamedTuple):
    """CRF parameters: feature weights for label 1 and transition scores between adjacent labels."""

    weights: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def fit(
        cls, chains: Sequence[Chain], labels: Sequence[Sequence[bool]]
    ) -> "ChainModel":
        """Fit the model by maximising the L2-regularised conditional log-likelihood with Adam."""
        positions = [names for chain in chains for names in chain]
        if not positions:
            raise ValueError("there is nothing to learn from")
        feature_index = {
            name: n for n, name in enumerate(sorted(set().union(*positions)))
        }
        feature_ids = np.array(
            [feature_index[name] for names in positions for name in sorted(names)]
        )
        position_ids = np.repeat(
            np.arange(len(positions)), [len(names) for names in positions]
        )
        lattice = _Lattice.of(np.array([len(chain) for chain in chains if chain]))
        y_true = np.array([label for chain in labels for label in chain], np.int64)
        observed_counts = np.bincount(
            2 * y_true[lattice.followers - 1] + y_true[lattice.followers], minlength=4
        )

        params, moment1, moment2 = np.zeros((3, len(feature_index) + 4))
        for step in range(1, _STEPS + 1):
            scores = np.bincount(position_ids, params[feature_ids], len(positions))
            marginals, expected_counts = lattice.expectations(
                scores, params[-4:].reshape(2, 2)
            )
            feature_gradient = np.bincount(
                feature_ids, (marginals - y_true)[position_ids]
            )
            gradient = (
                np.append(feature_gradient, expected_counts.ravel() - observed_counts)
                + _PENALTY * params
            )
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.05 * (gradient**2 - moment2)
            rate = _LEARNING_RATE * np.sqrt(1 - 0.95**step) / (1 - 0.9**step)
            params -= (
                rate
                * min(1, 4 * (1 - step / _STEPS))
                * moment1
                / (np.sqrt(moment2) + 1e-8)
            )
        weights = dict(zip(feature_index, params[:-4].tolist(), strict=True))
        return cls(weights, params[-4:].reshape(2, 2).tolist())

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Unknown features are ignored."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        best_0, best_1, backpointers = 0.0, 0.0, []
        for names in chain:
            scores_0 = (
                (best_0 + trans_00, best_1 + trans_10) if backpointers else (0.0, 0.0)
            )
            scores_1 = (
                (best_0 + trans_01, best_1 + trans_11) if backpointers else (0.0, 0.0)
            )
            backpointers.append((scores_0[1] > scores_0[0], scores_1[1] > scores_1[0]))
            best_0 = max(scores_0)
            best_1 = max(scores_1) + sum(self.weights.get(name, 0.0) for name in names)
        labels, label = [], best_1 > best_0
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


class _Lattice(NamedTuple):
    """Indices of the non-initial positions in a batch of chains, flat and grouped by time step."""

    followers: np.ndarray
    by_place: list[np.ndarray]

    @classmethod
    def of(cls, lengths: np.ndarray) -> "_Lattice":
        starts = buffers.counts_to_bounds(lengths)[:-1]
        by_step = [starts[lengths > step] + step for step in range(1, lengths.max())]
        return cls(buffers.concat_ranges(starts + 1, lengths - 1), by_step)

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get P(label = 1) per position and expected transition counts."""
        emissions = np.exp(np.outer(np.clip(scores, -60, 60), [-0.5, 0.5]))
        exp_transitions = np.exp(transitions)
        forward = _normalise_rows(emissions)
        backward = np.ones_like(emissions)
        for idx in self.by_place:
            forward[idx] = _normalise_rows(
                forward[idx - 1] @ exp_transitions * emissions[idx]
            )
        for idx in reversed(self.by_place):
            backward[idx - 1] = _normalise_rows(
                (backward[idx] * emissions[idx]) @ exp_transitions.T
            )
        idx = self.followers
        pairwise = (
            forward[idx - 1, :, None]
            * exp_transitions
            * (emissions * backward)[idx, None, :]
        )
        return _normalise_rows(forward * backward)[:, 1], _normalise_rows(
            pairwise.reshape(-1, 4)
        ).sum(axis=0)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
