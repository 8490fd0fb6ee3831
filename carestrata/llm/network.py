"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 24
_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
# L2 regularisation strength, expressed as an equivalent number of training examples.
_PRIOR = 0.3
_CALIBRATION_DIVISOR = 5
# Clip standardised features to this magnitude so that one outlier cannot dominate a prediction.
_CLIP_LIMIT = 6.0


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a single output logit.

    The last row of each weight array holds the biases.
    """

    mean: np.ndarray
    deviation: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each row."""
        return (
            _add_bias_column((self.inputs(features) @ self.hidden).clip(min=0))
            @ self.output
        )

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Standardise and clip the features, then append a bias column."""
        return _add_bias_column(
            ((features - self.mean) / self.deviation).clip(-_CLIP_LIMIT, _CLIP_LIMIT)
        )


def fit_network(
    features: np.ndarray, labels: np.ndarray, feature_scales: np.ndarray | float = 1.0
) -> Network:
    """Train on a stratified 80% split and fit the temperature on the holdout set.

    Labels must be in [0, 1]. With fewer than two distinct labels, the model always predicts their
    smoothed mean. Features are scaled to the standard deviations in ``feature_scales``, so those
    with a smaller scale are regularised more strongly.
    """
    num_features = features.shape[1]
    if len(np.unique(labels)) < 2:
        odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
        return Network(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros((num_features + 1, 0)),
            np.log([odds]),
        )
    is_holdout = np.zeros(len(labels), bool)
    is_holdout[
        np.argsort(labels, kind="stable")[
            _CALIBRATION_DIVISOR - 1 : -1 : _CALIBRATION_DIVISOR
        ]
    ] = True
    network = _train(features[~is_holdout], labels[~is_holdout], feature_scales)
    if not is_holdout.any():
        return network
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def _train(
    features: np.ndarray, labels: np.ndarray, feature_scales: np.ndarray | float
) -> Network:
    """Minimise cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    input_dim = features.shape[1] + 1
    hidden = rng.normal(0, 0.5 * input_dim**-0.5, (input_dim, _HIDDEN_UNITS))
    output = rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS + 1)
    deviation = (features.std(axis=0) + 1e-6) / feature_scales
    network = Network(features.mean(axis=0), deviation, hidden, output)
    inputs = network.inputs(features)
    moments = [np.zeros((2, *weights.shape)) for weights in (hidden, output)]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        activations = _add_bias_column((inputs[batch_indices] @ hidden).clip(min=0))
        output_errors = (
            _sigmoid(activations @ output) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_errors = np.outer(output_errors, output[:-1]) * (activations[:, :-1] > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_errors,
            output_errors @ activations,
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            (hidden, output), gradients, moments
        ):
            gradient[:-1] += _PRIOR / len(labels) * weights[:-1]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy by grid search.

    Uses Platt's label smoothing so that perfectly classified data does not drive it to 0.
    """
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = labels * (num_positive + 1) / (num_positive + 2) + (1 - labels) / (
        num_negative + 2
    )

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _add_bias_column(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])
