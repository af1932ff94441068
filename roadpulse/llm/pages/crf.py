"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roadpulse.llm.pages.features import FeatureSequence

# Longer sequences are split into chunks of this length, so training can run as a single batch.
_TRAINING_SEQUENCE_LENGTH = 48


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. The score sums feature weights at true positions, plus transition weights."""

    weights: dict[str, float]
    # Indexed by whether adjacent blocks share a container, the previous label and the next label.
    transitions: list[list[list[float]]]

    def evidence(self, sequence: FeatureSequence) -> list[float]:
        """Return each position's emission score for the true label. Unknown features score 0."""
        get_weight = self.weights.get
        return [
            sum([get_weight(name, 0.0) for name in names])
            for names in sequence.features
        ]

    def decode(self, sequence: FeatureSequence) -> list[bool]:
        """Return the highest-scoring labels using the Viterbi algorithm. Ties resolve to false."""
        emissions = self.evidence(sequence)
        if not emissions:
            return []
        false_score = 0.0
        true_score = emissions[0]
        backpointers = []
        for emission, same_container in zip(emissions[1:], sequence.joined[1:]):
            (false_to_false, false_to_true), (true_to_false, true_to_true) = (
                self.transitions[same_container]
            )
            to_false = false_score + false_to_false, true_score + true_to_false
            to_true = false_score + false_to_true, true_score + true_to_true
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + emission
        labels = [true_score > false_score]
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit_crf(
    examples: Sequence[tuple[FeatureSequence, Sequence[bool]]],
    steps: int = 120,
    l2_penalty: float = 0.1,
) -> LinearChainCRF:
    """Maximize the L2-regularized conditional log-likelihood with full-batch Adam."""
    training_set = _TrainingSet(examples)
    parameters = np.zeros(len(training_set.names) + 8)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gradient = training_set.gradient(parameters) - l2_penalty * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters += (
            0.4
            * (1 - step / (steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    weights = parameters[:-8]
    transitions = parameters[-8:].reshape(2, 2, 2)
    return LinearChainCRF(
        dict(zip(training_set.names, weights.tolist())), transitions.tolist()
    )


class _TrainingSet:
    """Labelled sequences stored as right-padded arrays of shape (position, chunk)."""

    def __init__(
        self, examples: Sequence[tuple[FeatureSequence, Sequence[bool]]]
    ) -> None:
        rows = [
            [*zip(sequence.features, sequence.joined, labels)]
            for sequence, labels in examples
        ]
        chunks = [
            row[start : start + _TRAINING_SEQUENCE_LENGTH]
            for row in rows
            for start in range(0, len(row), _TRAINING_SEQUENCE_LENGTH)
        ]
        self.names = sorted(
            {name for chunk in chunks for names, _, _ in chunk for name in names}
        )
        name_to_id = {name: feature_id for feature_id, name in enumerate(self.names)}
        shape = (_TRAINING_SEQUENCE_LENGTH, len(chunks))
        self._real, self._joined, self._labels = np.zeros((3, *shape), dtype=int)
        cell_ids, feature_ids = [], []
        for column, chunk in enumerate(chunks):
            for position, (names, same_container, label) in enumerate(chunk):
                cell = position, column
                self._real[cell], self._joined[cell], self._labels[cell] = (
                    True,
                    same_container,
                    label,
                )
                cell_ids += [position * len(chunks) + column] * len(names)
                feature_ids += sorted(name_to_id[name] for name in names)
        self._cells = np.array(cell_ids, dtype=int)
        self._features = np.array(feature_ids, dtype=int)
        transition_ids = 4 * self._joined[1:] + 2 * self._labels[:-1] + self._labels[1:]
        self._observed_moves = np.bincount(
            transition_ids.ravel(), self._real[1:].ravel(), 8
        )

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return observed minus expected feature and transition counts, using forward-backward."""
        mask = self._real
        emissions = np.bincount(self._cells, parameters[self._features], mask.size)
        unary = np.stack([np.zeros(mask.shape), emissions.reshape(mask.shape)], axis=-1)
        pairwise = (
            parameters[-8:].reshape(2, 2, 2)[self._joined] * mask[..., None, None]
        )
        pairwise = pairwise + unary[:, :, None, :]

        forward = unary.copy()
        backward = np.zeros_like(unary)
        for t in range(1, _TRAINING_SEQUENCE_LENGTH):
            incoming = forward[t - 1, :, :, None] + pairwise[t]
            forward[t] = np.logaddexp(incoming[:, 0], incoming[:, 1])
            outgoing = pairwise[-t] + backward[-t, :, None, :]
            backward[-t - 1] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        backward -= np.logaddexp.reduce(forward[-1], axis=-1, keepdims=True)

        residuals = (self._labels - np.exp(forward + backward)[..., 1]).ravel()
        pair_marginals = np.exp(
            forward[:-1, :, :, None] + pairwise[1:] + backward[1:, :, None, :]
        )
        transition_masks = np.stack(
            [mask[1:] * (self._joined[1:] == flag) for flag in (0, 1)]
        )
        expected_transitions = np.tensordot(
            transition_masks, pair_marginals, axes=2
        ).ravel()
        feature_gradient = np.bincount(
            self._features, residuals[self._cells], len(self.names)
        )
        return np.concatenate(
            [feature_gradient, self._observed_moves - expected_transitions]
        )
