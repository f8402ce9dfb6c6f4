"""Probability calibration for raw classifier scores."""

import numpy as np

_L2_PENALTY = 1e-4
_NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights so that ``sigmoid(scores @ weights)`` best predicts the held-out labels.

    As in Platt's method, the targets are smoothed away from 0 and 1, so the weights stay finite even for perfectly
    separable classes. Empty input returns all zeros.
    """
    positive_count = labels.sum()
    targets = np.where(
        labels == 1,
        (positive_count + 1) / (positive_count + 2),
        1 / (len(labels) - positive_count + 2),
    )

    def loss(candidate: np.ndarray) -> float:
        logits = scores @ candidate
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY / 2 * candidate @ candidate
        )

    weights = np.zeros(scores.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(scores @ weights)
        hessian = (
            scores.T * probabilities * (1 - probabilities)
        ) @ scores + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, scores.T @ (probabilities - targets) + _L2_PENALTY * weights
        )
        if np.allclose(step, 0, atol=1e-6):
            break
        weights = min(
            (weights - step / 4**backtracks for backtracks in range(5)), key=loss
        )
    return weights
