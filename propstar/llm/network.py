"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass

import numpy as np

from propstar.llm.calibration import fit_platt_scaling, sigmoid

_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_FOLDS = 5


@dataclass
class Network:
    """A classifier with centred inputs, a ReLU hidden layer and one logit. ``coldness`` is the inverse temperature.

    All features share one scale, ``spread``. With per-feature scaling, a feature that is nearly constant in training
    could dominate all others at inference.
    """

    centre: np.ndarray
    spread: float
    layers: list[np.ndarray]
    coldness: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute uncalibrated logits. Unlike ``matmul``, ``einsum`` rounds a row identically in every batch."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(
            np.einsum(
                "ij,jk->ik", (features - self.centre) / self.spread, hidden_weights
            )
            + hidden_bias,
            0,
        )
        return (hidden * output_weights).sum(axis=1) + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of class 1 for each row."""
        return sigmoid(self.coldness * self.logits(features))


def train_network(
    features: np.ndarray, labels: np.ndarray, hidden_size: int = 32, steps: int = 600
) -> Network:
    """Train a network on all rows and fit its temperature to out-of-fold logits from cross-validation.

    Training is deterministic for the same rows in the same order. With no training rows, every probability is 0.5.
    """
    folds = np.arange(len(labels)) % _FOLDS
    out_of_fold_logits = np.zeros(len(labels))
    for fold in np.unique(folds):
        train_mask = folds != fold
        out_of_fold_logits[~train_mask] = _descend(
            features[train_mask], labels[train_mask], hidden_size, steps
        ).logits(features[~train_mask])
    network = _descend(features, labels, hidden_size, steps)
    network.coldness = max(
        float(fit_platt_scaling(out_of_fold_logits[:, None], labels)[0]), 0.0
    )
    return network


def _descend(
    features: np.ndarray, labels: np.ndarray, hidden_size: int, steps: int
) -> Network:
    """Minimise the cross-entropy loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    params = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_size)),
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(num_features), 1.0, params)

    network = Network(
        features.mean(axis=0), np.sqrt(features.var(axis=0).mean()) + 1e-3, params
    )
    inputs = (features - network.centre) / network.spread
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            params,
            first_moments,
            second_moments,
            _compute_gradients(params, inputs[batch_indices], labels[batch_indices]),
        ):
            grad += _WEIGHT_DECAY * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _compute_gradients(
    params: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradient of the mean cross-entropy loss with respect to each weight and bias array."""
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    logit_grads = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grads,
        hidden_grads.sum(axis=0),
        hidden.T @ logit_grads,
        logit_grads.sum(keepdims=True),
    ]
