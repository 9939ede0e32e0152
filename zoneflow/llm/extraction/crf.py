"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of the feature weights of its main-text blocks, plus a
transition weight for each pair of adjacent labels. Transition weights depend on the type of
boundary between the two blocks (see ``JOINTS``).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from zoneflow.llm.arrays import lengths_to_run_ids, concat_ranges
from zoneflow.llm.extraction.features import JOINTS, FeatureChain

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.25
_L2_PENALTY = 0.3

# For training, long pages are split into chains of this many blocks and processed as one batch.
_TRAINING_CHAIN_LENGTH = 48


@dataclass(frozen=True)
class BlockLabeller:
    """A CRF with ``weights`` by feature and ``transitions[boundary][previous label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def label(self, chain: FeatureChain) -> list[bool]:
        """Decode the best label sequence with Viterbi. True marks main text; ties go to False."""
        other_score = main_score = 0.0
        backpointers = []
        for position, (features, boundary) in enumerate(zip(*chain)):
            (stay_other, to_main), (to_other, stay_main) = (
                self.transitions[boundary] if position else _ZERO_TRANSITIONS
            )
            backpointers.append(
                (
                    main_score + to_other > other_score + stay_other,
                    main_score + stay_main > other_score + to_main,
                )
            )
            other_score, main_score = max(
                other_score + stay_other, main_score + to_other
            ), max(other_score + to_main, main_score + stay_main)
            main_score += sum(filter(None, map(self.weights.get, features)))
        labels, label = [], main_score > other_score
        for previous_labels in reversed(backpointers):
            labels.append(label)
            label = previous_labels[label]
        return labels[::-1]


_ZERO_TRANSITIONS = ((0.0, 0.0), (0.0, 0.0))


def train(
    chains: Sequence[FeatureChain], labels: Sequence[Sequence[bool]]
) -> BlockLabeller:
    """Maximise the L2-regularised conditional log-likelihood using full-batch Adam."""
    likelihood = LogLikelihood(chains, labels)
    parameters, first_moment, second_moment = np.zeros((3, likelihood.parameter_count))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = likelihood.gradient(parameters) - _L2_PENALTY * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1)) / np.sqrt(1 - 0.9**step)
        )
        parameters += step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    weights, transitions = likelihood.split(parameters)
    return BlockLabeller(
        dict(zip(likelihood.names, weights.tolist())), transitions.tolist()
    )


class LogLikelihood:
    """Log-likelihood of labelled chains. Parameters are feature weights followed by transitions."""

    def __init__(
        self, chains: Sequence[FeatureChain], labels: Sequence[Sequence[bool]]
    ):
        blocks = [features for chain in chains for features in chain.features]
        self.names = sorted({name for features in blocks for name in features})
        self.parameter_count = len(self.names) + 4 * len(JOINTS)
        feature_ids = {name: index for index, name in enumerate(self.names)}
        self._features = np.array(
            [feature_ids[name] for block in blocks for name in block], int
        )
        self._owners = lengths_to_run_ids(
            np.array([len(features) for features in blocks], int)
        )
        self._joints = np.array(
            [boundary for chain in chains for boundary in chain.joints], int
        )
        self._labels = np.array([label for page in labels for label in page], int)
        positions = (
            concat_ranges(0, np.array([len(page) for page in labels], int))
            % _TRAINING_CHAIN_LENGTH
        )
        self._by_place = [
            np.flatnonzero(positions == position)
            for position in range(1, _TRAINING_CHAIN_LENGTH)
        ]
        self._followers = np.flatnonzero(positions)

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(self.names)], parameters[len(self.names) :].reshape(
            -1, 2, 2
        )

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return observed counts minus the expected counts from the forward-backward algorithm."""
        weights, transitions = self.split(parameters)
        scores = np.bincount(self._owners, weights[self._features], len(self._labels))
        emissions = np.exp(np.outer(scores, [-0.5, 0.5]))
        potentials = np.exp(transitions)[self._joints] * emissions[:, None, :]
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for blocks in self._by_place:
            forward[blocks] = _shares(
                np.einsum("bi,bij->bj", forward[blocks - 1], potentials[blocks])
            )
        for blocks in reversed(self._by_place):
            backward[blocks - 1] = _shares(
                np.einsum("bij,bj->bi", potentials[blocks], backward[blocks])
            )

        residuals = self._labels - _shares(forward * backward)[:, 1]
        successors, labels = self._followers, self._labels
        pair_scores = (
            forward[successors - 1, :, None]
            * potentials[successors]
            * backward[successors, None, :]
        )
        pair_residuals = -_shares(pair_scores.reshape(-1, 4))
        pair_residuals[
            np.arange(len(successors)), 2 * labels[successors - 1] + labels[successors]
        ] += 1
        transition_gradient = (
            np.eye(len(JOINTS))[self._joints[successors]].T @ pair_residuals
        )
        feature_gradient = np.bincount(
            self._features, residuals[self._owners], len(self.names)
        )
        return np.concatenate([feature_gradient, transition_gradient.ravel()])


def _shares(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1)))
