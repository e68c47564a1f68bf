"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary labels 0 and 1."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The feature names at each position of one sequence.
Features = Sequence[Sequence[str]]

_STEP_SIZE = 0.2
_MOMENTUM = 0.9
_SCALE_MEMORY = 0.99


@dataclass(frozen=True)
class Crf:
    """``weights`` holds each feature's score for label 1, and ``transitions[a][b]`` scores ``b`` following ``a``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def evidence(self, features: Sequence[str]) -> float:
        return sum(filter(None, map(self.weights.get, features)))

    def decode(self, sequence: Features) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. The initial state is 0, and ties resolve to 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0, score_1, backpointers = 0.0, -np.inf, []
        for features in sequence:
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = max(score_0 + trans_00, score_1 + trans_10), max(
                score_0 + trans_01, score_1 + trans_11
            ) + self.evidence(features)
        labels, label = [], score_1 > score_0
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def fit(
    sequences: Sequence[Features],
    labels: Sequence[Sequence[bool]],
    l2_penalty: float = 0.3,
    steps: int = 120,
) -> Crf:
    """Fit a CRF with Adam, maximizing the conditional log-likelihood minus ``l2_penalty / 2 * sum(weights ** 2)``."""
    position_features = [features for sequence in sequences for features in sequence]
    if not position_features:
        return Crf({}, [[0.0, 0.0], [0.0, 0.0]])
    feature_ids = {
        name: i
        for i, name in enumerate(
            sorted({name for names in position_features for name in names})
        )
    }
    columns = np.array(
        [feature_ids[name] for names in position_features for name in names], np.int64
    )
    rows = np.repeat(
        np.arange(len(position_features)), [len(names) for names in position_features]
    )
    lengths = np.array([len(sequence) for sequence in sequences])
    targets = np.array([label for sequence in labels for label in sequence], np.int64)
    prev_targets = np.array(
        [label for sequence in labels for label in [False, *sequence][:-1]], np.int64
    )
    transition_counts = np.bincount(2 * prev_targets + targets, minlength=4)

    parameters, first_moment, second_moment = np.zeros((3, len(feature_ids) + 4))
    for step in range(1, steps + 1):
        emissions = np.bincount(rows, parameters[columns], len(position_features))
        marginals = pair_marginals(emissions, parameters[-4:].reshape(2, 2), lengths)
        feature_grad = np.bincount(
            columns, (targets - marginals[:, :, 1].sum(axis=1))[rows], len(feature_ids)
        )
        gradient = (
            np.append(feature_grad, transition_counts - marginals.sum(axis=0).ravel())
            - l2_penalty * parameters
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        parameters += (
            _STEP_SIZE
            * first_moment
            / (1 - _MOMENTUM**step)
            / np.sqrt(second_moment / (1 - _SCALE_MEMORY**step) + 1e-12)
        )
    return Crf(
        dict(zip(feature_ids, parameters[:-4].tolist())),
        parameters[-4:].reshape(2, 2).tolist(),
    )


def pair_marginals(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return P(previous label, current label) per position, running forward-backward over all sequences at once."""
    potentials = transitions + np.multiply.outer(emissions, [[0, 1], [0, 1]])
    starts = np.cumsum(lengths) - lengths
    indices_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max())
    ]
    log_alpha = np.tile([0, -np.inf], (len(emissions), 1))
    log_beta = np.zeros((len(emissions), 2))
    for indices in indices_by_step:
        path_scores = log_alpha[indices - 1, :, None] + potentials[indices - 1]
        log_alpha[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for indices in reversed(indices_by_step):
        path_scores = potentials[indices] + log_beta[indices, None, :]
        log_beta[indices - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    log_joint = log_alpha[:, :, None] + potentials + log_beta[:, None, :]
    unnormalized = np.exp(log_joint - log_joint.max(axis=(1, 2), keepdims=True))
    return unnormalized / unnormalized.sum(axis=(1, 2), keepdims=True)
