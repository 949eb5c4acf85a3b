"""Two-layer neural network for binary classification, with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 256
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.002
_CALIBRATION_DIVISOR = 5
_MIN_CALIBRATION_ROWS = 10
_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class Network:
    """Multilayer perceptron with standardised inputs, one ReLU hidden layer and one output logit."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        """Convert features to clipped z-scores for the first layer."""
        return np.clip((features - self.mean) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return _forward(self.weights, self.standardised(features))[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probabilities of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 32,
    steps: int = 2000,
    seed: int = 0,
) -> Network:
    """Train on 80% of the rows and fit the temperature on the held-out 20%.

    With fewer than 50 rows, all are used for training and the temperature stays 1. With no rows,
    the network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    first_layer = rng.normal(0, num_features**-0.5, (num_features, hidden_size))
    weights = [first_layer, np.zeros(hidden_size), np.zeros(hidden_size), np.zeros(1)]
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), weights)
    holdout_size = len(labels) // _CALIBRATION_DIVISOR
    holdout_size = holdout_size if holdout_size >= _MIN_CALIBRATION_ROWS else 0
    holdout_idx, train_idx = np.split(rng.permutation(len(labels)), [holdout_size])
    network = Network(
        features[train_idx].mean(axis=0),
        features[train_idx].std(axis=0) + 1e-4,
        weights,
    )
    _train(
        weights,
        network.standardised(features[train_idx]),
        labels[train_idx],
        steps,
        rng,
    )
    if not holdout_size:
        return network
    temperature = fit_temperature(
        network.logits(features[holdout_idx]), labels[holdout_idx]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss, by bisection on the loss gradient.

    Targets are smoothed as in Platt (1999); otherwise a perfectly classified sample would drive
    the temperature to zero.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    low, high = 0.05, 20.0
    for _ in range(40):
        middle = (low * high) ** 0.5
        is_overconfident = (_sigmoid(logits / middle) - targets) @ logits > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return low


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _train(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimise L2-regularised log loss in place, using Adam with linear learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden, logits = _forward(weights, inputs[batch_idx])
        error = (_sigmoid(logits) - labels[batch_idx]) / _BATCH_ROWS
        hidden_error = np.outer(error, weights[2]) * (hidden > 0)
        gradients = (
            inputs[batch_idx].T @ hidden_error + _WEIGHT_DECAY * weights[0],
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * weights[2],
            error.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, m, v, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
