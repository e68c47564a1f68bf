"""Positive-unlabelled (PU) learning with the non-negative risk estimator (Kiryo et al., 2017).

Unlabelled text is a mixture in which a fraction ``prior`` is positive. Its loss against the negative label, minus
``prior`` times the same loss on known positives, therefore estimates the loss on true negatives. A flexible model can
push that estimate below zero by overfitting the positives; when it does, training takes a gradient ascent step on it.
"""

from dataclasses import dataclass

import numpy as np

_STEPS = 300
_STEP_SIZE = 0.1
_MOMENTUM = 0.9


@dataclass(frozen=True)
class Examples:
    """A sparse count matrix: entry ``i`` is one occurrence of feature ``features[i]`` in example ``rows[i]``.

    ``shares`` are sample weights that sum to 1, giving the fraction of all text that each example represents.
    They are uniform by default.
    """

    rows: np.ndarray
    features: np.ndarray
    count: int
    shares: np.ndarray | None = None

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(self.rows, weights[self.features], self.count)

    def mean_score(self, weights: np.ndarray, bias: float) -> tuple[float, np.ndarray]:
        """Return the mean score, which equals the sigmoid loss against the negative label, and its gradient."""
        scores = sigmoid(self.margins(weights, bias))
        weighted_scores = (
            scores / self.count if self.shares is None else scores * self.shares
        )
        margin_grads = weighted_scores * (1 - scores)
        return weighted_scores.sum(), np.bincount(
            self.features, margin_grads[self.rows], len(weights)
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit(
    positives: Examples, unlabelled: Examples, features: int, prior: float, bias: float
) -> np.ndarray:
    """Fit non-negative weights by normalised projected gradient descent with momentum and linear step size decay."""
    weights, velocity = np.zeros((2, features))
    for step in range(_STEPS):
        positive_score, positive_grad = positives.mean_score(weights, bias)
        unlabelled_score, unlabelled_grad = unlabelled.mean_score(weights, bias)
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        grad = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        grad = np.where((weights == 0) & (grad > 0), 0.0, grad)
        if not grad.any():
            break
        velocity = _MOMENTUM * velocity + grad / np.abs(grad).max()
        weights = np.maximum(weights - _STEP_SIZE * (1 - step / _STEPS) * velocity, 0)
    return weights
